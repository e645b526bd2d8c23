"""Tests that jobs which write files or assign row numbers return the same results when Spark retries tasks."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

from fleetgauge.llm import jobs
from fleetgauge.llm.token_store import TokenStore
from fleetgauge.llm.warc import read_warc_files
from fleetgauge.session import build_session
from tests.compare import collect_tuples


def collect_results(
    spark: SparkSession, folder: str, output: Path
) -> list[list[tuple]]:
    result_dfs = [
        jobs.token_store(spark, folder, f"{output}/tokens"),
        jobs.exact_dedup(spark, folder, f"{output}/index"),
        jobs.best_fit_packing(spark, folder),
        jobs.lexical_search(spark, folder),
        jobs.web_archive(spark, folder, f"{output}/pages", f"{output}/warc"),
        read_warc_files(spark, f"{output}/warc").select("head", "payload", "tail"),
    ]
    return [sorted(collect_tuples(df)) for df in result_dfs]


def results_after_failures(folder: str, output: Path) -> list[list[tuple]]:
    """Run the jobs with retries enabled, failing each `mapInArrow` task once after it finishes its work."""
    spark = build_session(
        "local[4,3]", {"spark.sql.shuffle.partitions": "2", "spark.log.level": "OFF"}
    )
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("This attempt is lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = flaky_map_in_arrow
    with spark:
        return collect_results(spark, folder, output)


def test_failed_attempts_leave_orphan_files_without_changing_results(
    spark, sample_data, tmp_path
):
    data_dir = sample_data("sf0.001")
    retry_dir = tmp_path / "retried"
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(results_after_failures, data_dir, retry_dir)
        expected = collect_results(spark, data_dir, tmp_path / "plain")
        assert all(expected) and retry_future.result() == expected
    store = TokenStore.open(f"{retry_dir}/tokens")
    assert len(list(retry_dir.glob("tokens/shards/*.ids"))) == 2 * len(store.shards)
