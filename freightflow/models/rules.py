"""Association rules between handling requirements, mined level by level as in the Apriori algorithm."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, sort_array

from freightflow.functions.lines import WORD
from freightflow.functions.packages import normalize_requirements
from freightflow.operators.joins import join_lookup
from freightflow.sources.scratch import Saved, save
from freightflow.sources.tables import read_table


def mine_association_rules(
    shipments: DataFrame,
    max_antecedent_size: int = 3,
    inverse_min_support: int = 1000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine ``given`` -> ``implied`` rules that hold for at least ``1 / inverse_min_support`` of shipments with requirements.

    ``confidence`` is the share of shipments with the antecedent that also have the consequent, and
    ``lift`` is the confidence divided by the consequent's support.
    """
    words = sort_array(
        F.filter(normalize_requirements(), lambda word: word.rlike(WORD))
    )
    # There are few distinct requirement lists, so aggregate before normalizing.
    raw_counts = (
        shipments.where("array_size(requirements) > 0")
        .groupBy("requirements")
        .agg(expr("count(*) AS n"))
    )
    baskets = save(
        raw_counts.select(words.alias("rest"), "n").where("array_size(rest) > 0"),
        total=F.sum("n"),
    )
    total = baskets.measures["total"] or 0
    itemsets = _find_frequent_itemsets(
        baskets.frame,
        max_antecedent_size + 1,
        f"{inverse_min_support} * n_both >= {total}",
    )

    rules = itemsets.frame.selectExpr("*", "explode(words) AS implied").selectExpr(
        "array_remove(words, implied) AS given", "implied", "n_both"
    )
    consequents = itemsets.where("array_size(words) = 1").select(
        "words[0] AS implied", "n_both AS n_implied"
    )
    antecedents = itemsets.select("words AS given", "n_both AS n_given")
    rule_counts = rules.join(antecedents.for_join, "given").join(
        consequents.for_join, "implied"
    )
    scored_rules = rule_counts.selectExpr(
        "array_join(given, ',') AS given",
        "implied",
        "n_both",
        "n_both / n_given AS confidence",
        f"n_both / n_given / (n_implied / {total}) AS lift",
    )
    return scored_rules.where(col("confidence") >= min_confidence)


def _find_frequent_itemsets(
    baskets: DataFrame, max_size: int, support_predicate: str
) -> Saved:
    """Return the frequent itemsets as sorted ``words`` arrays. Infrequent itemsets are pruned at each level."""
    levels = []
    occurrences = baskets.withColumn("words", array().cast("array<string>"))
    for _ in range(max_size):
        candidates = occurrences.selectExpr(
            "*", "posexplode(rest) AS (place, word)"
        ).selectExpr(
            "array_append(words, word) AS words",
            "slice(rest, place + 2, array_size(rest)) AS rest",
            "n",
        )
        levels.append(
            save(
                candidates.groupBy("words")
                .agg(expr("sum(n) AS n_both"))
                .where(support_predicate)
            )
        )
        occurrences = join_lookup(
            candidates, levels[-1], ["words"], how="left_semi", spread_by=["rest"]
        )
    itemsets = reduce(DataFrame.unionByName, (level.frame for level in levels))
    return Saved(
        itemsets,
        sum(level.n_rows for level in levels),
        sum(level.n_bytes for level in levels),
    )


def requirement_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requirements that imply another, so that bookings missing it can be flagged."""
    return mine_association_rules(read_table(spark, data_dir, "shipments"))
