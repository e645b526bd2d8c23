"""Mine association rules that predict a label from tokens, and match them using an inverted index.

Tokens that occur in exactly the same examples, such as a site's hundreds of tracking parameters, are equivalent for
any label. Only one representative of each equivalence class is mined, and the resulting rules match any member.

Only DataFrame functions and Spark's built-in FP-growth are used, so no Python runs on the executors.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.primitives.joins import repartition_for_fan_out, salted_join
from fleetgauge.session import checkpoint_iteration

# FP-growth enumerates every frequent subset of a basket, so baskets are capped at this many tokens per rule token.
TOKENS_PER_GROUP = 3


@dataclass(frozen=True)
class Pruning:
    """Support, confidence and length thresholds for mined rules.

    A rule must match at least a `min_support` fraction of the positive examples, and at least `min_examples` of them.
    At least a `min_confidence` fraction of its matches must be positive, and it may have at most `max_tokens` tokens.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.95
    max_tokens: int = 3


def matching_rules(df: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to every rule whose `pattern` is a subset of the row's distinct `tokens`.

    Each rule is indexed by one `key`, its rarest token, so a row is only checked against rules indexed by its tokens
    and matches each at most once. With `how="left"`, rows are also returned one or more times with null rule columns.
    Rules may have `choices`: a list of equivalent tokens for each rule token, rarest first. The output `pattern`
    contains the tokens that matched in the row.
    """
    if "choices" not in rules.columns:
        rarest_first = F.array_union(F.array("key"), "pattern")
        rules = rules.withColumn(
            "choices", F.transform(rarest_first, lambda token: F.array(token))
        )
    rule_struct = F.struct(*(name for name in rules.columns if name != "key")).alias(
        "filed"
    )
    rule_index = rules.select(F.explode(F.col("choices")[0]).alias("key"), rule_struct)
    joined = salted_join(
        df.withColumn("key", F.explode_outer("tokens")), rule_index, ["key"], how
    )
    matched_tokens = F.transform(
        "filed.choices",
        lambda choices: F.array_min(F.array_intersect(choices, "tokens")),
    )
    is_match = (F.col("own")[0] == F.col("key")) & F.forall("own", F.isnotnull)
    matched_rule = F.when(
        is_match, F.col("filed").withField("pattern", F.sort_array("own"))
    )
    joined = joined.withColumn("own", matched_tokens).withColumn("filed", matched_rule)
    return (
        joined if how == "left" else joined.where(F.col("filed").isNotNull())
    ).select(*df.columns, "key", "filed.*")


def _split_long_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split long baskets so that every combination of `max_tokens` items appears in at least one sub-basket."""
    n_groups = F.greatest(
        F.ceil(F.size("items") / TOKENS_PER_GROUP), F.lit(max_tokens)
    ).cast("int")
    group, slices = F.lit(-1), []
    for n_remaining in range(max_tokens, 0, -1):
        baskets = baskets.withColumn(
            f"group_{n_remaining}",
            F.explode(F.sequence(group + 1, n_groups - n_remaining)),
        )
        group = F.col(f"group_{n_remaining}")
        slices.append(F.slice("items", group * TOKENS_PER_GROUP + 1, TOKENS_PER_GROUP))
    return baskets.select(F.concat(*slices).alias("items"))


def _frequent_patterns(
    positives: DataFrame, tokens: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return every `pattern` of 2 to `max_tokens` of the `tokens` that occurs in at least `min_count` positives.

    The result may also include some less frequent patterns.
    """
    example_tokens = positives.select("example", F.explode("tokens").alias("key"))
    # Prefix each token with its frequency so that sorting a pattern puts its rarest token first.
    ranked = tokens.select(
        "key", F.format_string("%019d%s", "n_examples", "key").alias("item")
    )
    items = F.sort_array(F.collect_list("item")).alias("items")
    full_baskets = (
        salted_join(example_tokens, ranked, ["key"]).groupBy("example").agg(items)
    )
    baskets = checkpoint_iteration(
        _split_long_baskets(
            repartition_for_fan_out(full_baskets.where(F.size("items") > 1)), max_tokens
        )
    )
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0),
        numPartitions=int(
            positives.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.where(
        F.size("items").between(2, max_tokens)
    )
    by_rarity = F.transform(
        F.sort_array("items"), lambda item: F.substr(item, F.lit(20))
    )
    return checkpoint_iteration(
        itemsets.select(
            by_rarity[0].alias("key"), F.sort_array(by_rarity).alias("pattern")
        )
    )


def _candidate_tokens(
    token_stats: DataFrame, n_negatives: int, pruning: Pruning
) -> DataFrame:
    """Return one `key` per set of equivalent tokens (`alike`) that could appear in a minimal multi-token rule.

    Each token in such a rule must exclude at least one negative example, and can only exclude those that lack it.
    """
    negative_count = F.col("n_examples") - F.col("support")
    candidates = token_stats.where(
        (F.col("confidence") < pruning.min_confidence) & (negative_count < n_negatives)
    )
    max_excluded = (pruning.max_tokens - 1) * (
        candidates.agg(F.max(n_negatives - negative_count)).first()[0] or 0
    )
    max_confidence = F.col("support") / (
        F.col("support") + F.greatest(negative_count - max_excluded, F.lit(0))
    )
    token_groups = candidates.where(max_confidence >= pruning.min_confidence).groupBy(
        "n_examples", "signature"
    )
    return checkpoint_iteration(
        token_groups.agg(
            F.min("key").alias("key"),
            F.sort_array(F.collect_list("key")).alias("alike"),
        )
    )


def _with_equivalent_tokens(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumnRenamed("key", "rarest").withColumn(
        "key", F.explode("pattern")
    )
    joined = salted_join(rule_tokens, tokens.select("key", "alike"), ["key"])
    choices = F.sort_array(
        F.collect_list(F.struct(F.col("key") != F.col("rarest"), "alike"))
    )["alike"]
    rule_columns = [F.col("rarest").alias("key"), "pattern", "support", "confidence"]
    return joined.groupBy(*rule_columns).agg(choices.alias("choices"))


def mine_rules(examples: DataFrame, pruning: Pruning = Pruning()) -> DataFrame:
    """Find the exact set of minimal token combinations that satisfy `pruning`, counting over all examples.

    Each example has a unique `example` id, distinct `tokens` and a boolean `positive`. Each rule has a sorted
    `pattern`, an index `key`, its `support` among positive examples, its `confidence`, and the equivalent tokens
    that it matches (`choices`).
    """
    examples = checkpoint_iteration(
        repartition_for_fan_out(examples.select("example", "tokens", "positive"))
    )
    positives = examples.where("positive")
    n_positives, n_examples = examples.agg(F.count_if("positive"), F.count("*")).first()
    min_count = max(
        math.ceil(pruning.min_support * n_positives), pruning.min_examples, 1
    )
    is_confident = F.col("confidence") >= pruning.min_confidence

    def score_frequent_patterns(matches: DataFrame) -> DataFrame:
        signature = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "example")) for seed in range(2))
        ).alias("signature")
        counts = matches.groupBy("key", "pattern").agg(
            F.count("*").alias("n_examples"),
            F.count_if("positive").alias("support"),
            signature,
        )
        frequent = counts.where(F.col("support") >= min_count)
        return checkpoint_iteration(
            frequent.withColumn("confidence", F.col("support") / F.col("n_examples"))
        )

    example_tokens = examples.select(
        F.explode("tokens").alias("key"), "example", "positive"
    )
    token_stats = score_frequent_patterns(
        example_tokens.withColumn("pattern", F.array("key"))
    )
    tokens = _candidate_tokens(token_stats, n_examples - n_positives, pruning)
    patterns = _frequent_patterns(positives, tokens, min_count, pruning.max_tokens)
    confident_rules = score_frequent_patterns(matching_rules(examples, patterns)).where(
        is_confident
    )
    rule_tokens = confident_rules.select(F.col("pattern").alias("tokens"))
    supersets = matching_rules(rule_tokens, confident_rules).where(
        F.size("pattern") < F.size("tokens")
    )
    minimal_rules = confident_rules.join(
        supersets.select(F.col("tokens").alias("pattern")), "pattern", "left_anti"
    )
    multi_token_rules = _with_equivalent_tokens(minimal_rules, tokens)
    single_token_rules = token_stats.where(is_confident).withColumn(
        "choices", F.array("pattern")
    )
    return checkpoint_iteration(
        multi_token_rules.union(single_token_rules.select(*multi_token_rules.columns))
    )
