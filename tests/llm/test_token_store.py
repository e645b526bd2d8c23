"""Tests that token IDs round-trip through the token store, via both key lookups and raw shard files."""

import uuid
from pathlib import Path

import numpy as np
import pytest

from fleetgauge.llm import perfect_hash, token_store
from fleetgauge.llm.token_store import TokenStore, write_token_store
from tests.compare import assert_rows
from tests.fleet import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_invalid_rows,
)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 2**40 - 2**62
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.slot_of(
        keys, pilots[perfect_hash.bucket_of(keys, n_keys)], n_keys
    )
    assert np.array_equal(np.sort(slots), np.arange(n_keys))


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5]))


def test_documents_round_trip_by_key_and_are_stored_in_doc_id_order(
    spark, encode, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "PART_SIZES", (1, 10))
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed) for seed in range(60))]
    rows = [
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
        *((500 - 9 * n, text) for n, text in enumerate(texts)),
    ]
    store_dir = tmp_path / "a store"
    written_store = write_token_store(
        documents(spark, with_invalid_rows(rows)), 2, str(store_dir), n_shards=4
    )
    # Simulate an orphan file left by a failed task attempt.
    (store_dir / "shards" / f"000000-{uuid.uuid4().hex[:12]}.ids").write_bytes(b"stray")

    tokens_by_doc = {doc_id: [*encode(text), 2] for doc_id, text in sorted(rows)}
    store = TokenStore.open(written_store.uri)
    payload = np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name, _ in store.shards]
    )
    assert len(store.shards) == 4 and payload.tolist() == [
        token_id for token_ids in tokens_by_doc.values() for token_id in token_ids
    ]
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in tokens_by_doc
    } == tokens_by_doc
    assert all(store.get(doc_id) is None for doc_id in range(501, 600))

    offsets = dict(
        zip(
            tokens_by_doc,
            np.cumsum([0, *map(len, tokens_by_doc.values())]),
            strict=False,
        )
    )
    expected = {
        doc_id: (
            doc_id,
            offsets[doc_id],
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
        )
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert_rows(store.fetch(store.doc_ids(spark)), expected.values())
    lookup_df = create_df(
        spark, "doc_id int", [(500,), (500,), (482,), (499,), (None,)]
    )
    assert_rows(store.fetch(lookup_df), [expected[500], expected[500], expected[482]])


def test_token_ids_over_16_bits_widen_dtype_and_truncated_shard_raises(
    spark, encode, output
):
    store = write_token_store(documents(spark, [(1, "one")]), 70_000, output)
    assert store.get(1).tolist() == [*encode("one"), 70_000]
    # The shard is deliberately corrupted.
    Path(output, store.shards[0][0]).write_bytes(b"cut")
    with pytest.raises(ValueError):
        store.get(1)


def test_empty_input_creates_empty_store(spark):
    store = write_token_store(documents(spark, []), 2)
    assert (
        store.get(1) is None
        and store.fetch(create_df(spark, "doc_id int", [(1,)])).isEmpty()
    )
    assert store.doc_ids(spark).isEmpty()
