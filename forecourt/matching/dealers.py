"""Entity resolution for dealers: group dealer ids and name variants by business.

A *record* is a distinct pair of dealer id and name, from the sales or from the stored dimension. Three
matching rules apply, from strongest to weakest:

1. Ids that differ only in case or padding belong to the same *account*.
2. Accounts belong to the same business if their names are a fuzzy match and they sell through the
   same branches. Neither is enough alone: competitors share branches, and unrelated firms share a name and
   often one branch as well.
3. A record without an id is assigned to the business that uses its name, if there is exactly one. Such
   records never link two businesses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.sales import row_count, sum_or_zero, sum_columns
from forecourt.functions.text import normalised, null_if_empty
from forecourt.operators.components import connected_components
from forecourt.operators.grouping import aggregate_text
from forecourt.operators.joins import lookup
from forecourt.operators.merge import union_by_name
from forecourt.runtime.scratch import materialise

_TILE_SPELLINGS = 512
# Up to this size a branch has about as many spellings as a name has trigrams, so all-pairs comparison is cheaper.
_HOT_BRANCH_SPELLING_THRESHOLD = 32


def resolve_dealers(
    sales: DataFrame,
    dealer_dim: DataFrame,
    min_shared_branches: int = 2,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Map each dealer record to the master record of its business, returning one row per record.

    Two accounts match on branches if they have at least ``min_shared_branches`` in common and these make up
    at least ``min_overlap`` of the smaller account's sales.

    ``matched_by`` is ``master``, ``id``, ``name_and_branches``, ``name`` or ``unresolved``. An unresolved record
    has no id and a missing, unknown or ambiguous name, so it has no master. ``sale_rows`` counts the
    record's sales.
    """
    branch_records = _get_branch_records(sales, dealer_dim)
    keyed_records = branch_records.dropna(subset=["account", "branch_id"])
    branch_sales = materialise(
        keyed_records.groupBy("account", "branch_id").agg(*sum_columns("sale_rows"))
    )
    clusters = _cluster_accounts(
        keyed_records, branch_sales, min_shared_branches, min_overlap
    )
    records = materialise(
        lookup(branch_records, clusters, "account")
        .groupBy(
            "dealer_id",
            "dealer_name",
            "account",
            "name",
            coalesce("component", "account").alias("business"),
        )
        .agg(
            sum_or_zero("sale_rows").alias("sale_rows"),
            F.max("last_date_id").alias("last_date_id"),
        )
    )
    masters = materialise(_select_master_records(records.filter(isnotnull("business"))))
    is_master = (col("dealer_id") == col("master_dealer_id")) & equal_null(
        "dealer_name", "master_dealer_name"
    )
    matched_by = (
        when(isnull("business"), "unresolved")
        .when(is_master, "master")
        .when(isnull("account"), "name")
        .when(col("account") == normalised("master_dealer_id"), "id")
        .otherwise("name_and_branches")
    )
    return (
        lookup(_with_business_by_name(records), masters, "business")
        .withColumn("matched_by", matched_by)
        .select(
            "dealer_id",
            "dealer_name",
            "sale_rows",
            "master_dealer_id",
            "master_dealer_name",
            "matched_by",
        )
    )


def build_master_list(resolved: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`resolve_dealers` to one row per business, with id, record and sale counts."""
    return (
        resolved.filter(isnotnull("master_dealer_id"))
        .groupBy("master_dealer_id", "master_dealer_name")
        .agg(
            count_distinct("dealer_id").alias("id_count"),
            row_count("record_count"),
            *sum_columns("sale_rows"),
        )
    )


def _get_branch_records(sales: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    """Return dealer records by branch, with their ``account`` and a lowercase, whitespace-free ``name``."""
    group_keys = ["dealer_id", "dealer_name", "branch_id"]
    sales_records = aggregate_text(
        sales,
        group_keys,
        row_count("sale_rows"),
        F.max("date_id").alias("last_date_id"),
    )
    name = null_if_empty(regexp_replace(lower("dealer_name"), r"\s+", ""))
    cleaned = {
        "account": normalised("dealer_id"),
        "name": name,
        "branch_id": normalised("branch_id"),
    }
    return materialise(
        union_by_name(
            [sales_records, dealer_dim.select("dealer_id", "dealer_name")]
        ).withColumns(cleaned)
    )


def _is_fuzzy_match(left_col: str, right_col: str) -> Column:
    """Check that two names are within the allowed edit distance: 1 for 3 characters, 2 for 4, 3 for 9 and so on."""
    return levenshtein(left_col, right_col) <= sqrt(
        greatest(length(left_col), length(right_col))
    )


def _cluster_accounts(
    records: DataFrame,
    branch_sales: DataFrame,
    min_shared_branches: int,
    min_overlap: float,
) -> DataFrame:
    """Return the ``component`` of each ``account`` linked to another by similar names and shared branches.

    The first pass finds most matches at hot branches using trigram blocking. The second compares, at every
    branch, all accounts that are still in different components.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        is_match = (col("shared_branches") >= min_shared_branches) & (
            col("overlap") >= min_overlap
        )
        return materialise(
            _with_branch_overlap(pairs, branch_sales)
            .filter(is_match)
            .select("account", "larger")
            .toDF("a", "b")
        )

    def find_components(edges: DataFrame) -> DataFrame:
        return materialise(
            connected_components(edges).select(
                col("node").alias("account"), "component"
            )
        )

    sizes = branch_sales.groupBy("account").agg(
        F.sum("sale_rows").alias("size"), row_count("branches")
    )
    sizes = materialise(
        sizes.filter(col("branches") >= min_shared_branches).drop("branches")
    )
    spellings = (
        records.dropna(subset=["name"])
        .groupBy("account", "name", "branch_id")
        .agg(*sum_columns("sale_rows"))
    )
    eligible_spellings = materialise(lookup(spellings, sizes, "account", how="inner"))
    initial_edges = build_edges(
        _find_trigram_candidates(_filter_hot_branches(eligible_spellings))
    )
    initial_components = find_components(initial_edges)
    new_edges = build_edges(
        _find_remaining_candidates(eligible_spellings, initial_components)
    )
    return (
        initial_components
        if new_edges.isEmpty()
        else find_components(union_by_name([initial_edges, new_edges]))
    )


def _filter_hot_branches(spellings: DataFrame) -> DataFrame:
    """Keep the spellings at branches that exceed the spelling threshold and have more than one account."""
    account_counts = spellings.groupBy("branch_id", "account").agg(
        row_count("spellings")
    )
    branch_counts = account_counts.groupBy("branch_id").agg(
        row_count("accounts"), *sum_columns("spellings")
    )
    hot_branches = branch_counts.filter(
        (col("accounts") > 1) & (col("spellings") > _HOT_BRANCH_SPELLING_THRESHOLD)
    )
    return materialise(
        lookup(
            spellings,
            materialise(hot_branches.select("branch_id")),
            "branch_id",
            how="left_semi",
        )
    )


def _find_trigram_candidates(spellings: DataFrame) -> DataFrame:
    """Find a subset of the (``account``, ``larger``) pairs that have similar names at the same branch.

    Names are blocked by branch and trigram. Each is compared only with the largest account in its block,
    so the cost is linear in the number of input rows, however many dealers share a branch or name.
    """
    trigrams = regexp_extract_all(
        concat(lit("  "), "name", lit("  ")), lit("(?s)(?=(...)).")
    )
    blocks = spellings.withColumn("letters", explode(array_distinct(trigrams)))
    blocks = blocks.withColumn("place", xxhash64("branch_id", "letters")).drop(
        "branch_id", "letters"
    )
    largest = F.max(struct("size", "account", "sale_rows", "name"))
    representatives = blocks.groupBy("place").agg(
        largest.alias("host"), (F.min("account") < F.max("account")).alias("shared")
    )
    joined = lookup(
        blocks, materialise(representatives.filter("shared")), "place", how="inner"
    ).filter("account != host.account")
    pairs = joined.selectExpr(
        "account", "name", "host.account AS larger", "host.name AS larger_name"
    ).distinct()
    return materialise(
        pairs.filter(_is_fuzzy_match("name", "larger_name"))
        .select("account", "larger")
        .distinct()
    )


def _find_remaining_candidates(
    spellings: DataFrame, components: DataFrame
) -> DataFrame:
    """Find all cross-component (``account``, ``larger``) pairs that have similar names at the same branch.

    Names are blocked by branch only, as short names can match without sharing a trigram. Every pair has a
    member outside the branch's largest component, so the ids of one huge business are not paired with each other.
    The pairs of a hot branch are split into tiles to spread the comparisons across tasks.
    """
    labelled = lookup(spellings, components, "account").withColumn(
        "component", coalesce("component", "account")
    )
    component_sizes = labelled.groupBy("branch_id", "component").agg(
        row_count("members")
    )
    branch_stats = component_sizes.groupBy("branch_id").agg(
        F.max(struct("members", "component"))["component"].alias("main"),
        ceil((F.sum("members") - F.max("members")) / _TILE_SPELLINGS).alias(
            "tile_rows"
        ),
        ceil(F.sum("members") / _TILE_SPELLINGS).alias("tile_columns"),
    )
    candidates = materialise(
        lookup(
            labelled,
            materialise(branch_stats.filter("tile_rows > 0")),
            "branch_id",
            how="inner",
        )
    )

    def assign_tiles(
        df: DataFrame, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "branch_id",
            pmod(xxhash64("account", "name"), col(f"{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            struct(
                "size",
                "account",
                "name",
                "component",
                expr("component = main").alias("is_main"),
            ).alias(side),
        )

    left = assign_tiles(
        candidates.filter("component != main"), "one", "tile_row", "tile_column"
    )
    right = assign_tiles(candidates, "other", "tile_column", "tile_row")
    pairs = left.join(right.hint("merge"), ["branch_id", "tile_row", "tile_column"])
    matches = pairs.filter(
        expr("other.is_main OR one.component < other.component")
        & _is_fuzzy_match("one.name", "other.name")
    )
    smaller = least("one", "other")["account"]
    larger = greatest("one", "other")["account"]
    return materialise(
        matches.select(smaller.alias("account"), larger.alias("larger")).distinct()
    )


def _with_branch_overlap(pairs: DataFrame, branch_sales: DataFrame) -> DataFrame:
    """Add each pair's ``shared_branches`` count and ``overlap``, the share of the account's sales at those branches."""
    larger_account_branches = branch_sales.select(
        col("account").alias("larger"), "branch_id", lit(1).alias("is_shared")
    )
    joined = lookup(
        pairs.join(branch_sales, "account"),
        larger_account_branches,
        ["larger", "branch_id"],
    )
    overlap = F.sum(col("sale_rows") * col("is_shared")) / F.sum("sale_rows")
    return joined.groupBy(pairs.columns).agg(
        count("is_shared").alias("shared_branches"), overlap.alias("overlap")
    )


def _with_business_by_name(records: DataFrame) -> DataFrame:
    """Assign each record without an id to the business that uses its name, if there is exactly one."""
    unique_business = when(F.min("business") == F.max("business"), F.min("business"))
    business_by_name = records.groupBy("name").agg(unique_business.alias("business"))
    without_id = records.filter(isnull("account")).drop("business")
    return records.filter(isnotnull("account")).unionByName(
        lookup(without_id, business_by_name, "name")
    )


def _select_master_records(records: DataFrame) -> DataFrame:
    """Select each business's most frequent record among those that fuzzy-match its most recently used name."""
    latest_name = F.max(struct(isnotnull("name"), "last_date_id", "sale_rows", "name"))[
        "name"
    ]
    with_latest = lookup(
        records,
        materialise(records.groupBy("business").agg(latest_name.alias("latest"))),
        "business",
    )
    master = F.max(
        struct(
            _is_fuzzy_match("name", "latest"), "sale_rows", "dealer_id", "dealer_name"
        )
    )
    return with_latest.groupBy("business").agg(
        master["dealer_id"].alias("master_dealer_id"),
        master["dealer_name"].alias("master_dealer_name"),
    )
