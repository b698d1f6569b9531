"""Catalog jobs: deduplication, data-quality reports and profiles of published segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodseg.functions.vectors import all_of, any_of, finite_or_null, is_finite, is_infinite, is_missing
from foodseg.operators import quality
from foodseg.operators.dedup import copy_groups, latest_by, row_digest
from foodseg.operators.features import check_numeric, feature_set_columns, scaler_fit
from foodseg.operators.neighbours import nearest_better
from foodseg.operators.runs import canonical_map, latest_published_run_id
from foodseg.session import bounded_broadcast, materialize, new_work_dir, replace_table
from foodseg.sources import tables
from foodseg.sources.tables import FEATURES, NUTRIENTS

_NON_KEY = [
    "code", "creator", "created_t", "last_modified_t", "product_name", "brands", "categories", "countries",
    "nutriscore_grade", "ingredients_text", *NUTRIENTS,
]

# Expected results, stated in DuckDB SQL over the tables registered under their names.
DEDUP_PRODUCTS_LATEST_SQL = """
SELECT code, arg_max(line_no, (last_modified_t, line_no)) AS line_no, max(last_modified_t) AS last_modified_t,
       count(*)::BIGINT AS versions
FROM food_products GROUP BY code
"""

_COPIES = """
WITH g AS (
  SELECT code, count(*) AS n, min(line_no) AS first_line, max(line_no) AS last_line
  FROM food_products GROUP BY {keys}
)
""".format(keys=", ".join(_NON_KEY))

DUPLICATE_ROWS_REPORT_SQL = (
    _COPIES
    + """
SELECT code, sum(n)::BIGINT AS lines, count(*)::BIGINT AS distinct_versions,
       min(first_line) AS first_line_no, max(last_line) AS last_line_no
FROM g GROUP BY code HAVING sum(n) >= 2
"""
)

DROP_REPEATED_LINES_SQL = """
SELECT min(line_no) AS line_no, code, last_modified_t, count(*)::BIGINT AS copies
FROM food_products GROUP BY {keys}
""".format(keys=", ".join(_NON_KEY))

FEATURE_VALIDATION_REPORT_SQL = """
WITH a AS (SELECT count(*) AS lines,
  count(*) FILTER (WHERE {all_missing}) AS all_six_missing, {aggs} FROM food_products)
SELECT slot::INT AS slot, column_name, lines::BIGINT AS lines, nulls::BIGINT AS nulls, nans::BIGINT AS nans,
       pos_inf::BIGINT AS pos_inf, neg_inf::BIGINT AS neg_inf, negatives::BIGINT AS negatives,
       all_six_missing::BIGINT AS all_six_missing
FROM a, (VALUES {vals}) v(slot, column_name, nulls, nans, pos_inf, neg_inf, negatives)
""".format(
    all_missing=" AND ".join(f"({c} IS NULL OR isnan({c}))" for c in FEATURES),
    aggs=", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS nu{i}, count(*) FILTER (WHERE isnan({c})) AS na{i}, "
        f"count(*) FILTER (WHERE {c} = 'Infinity'::DOUBLE) AS pi{i}, "
        f"count(*) FILTER (WHERE {c} = '-Infinity'::DOUBLE) AS ni{i}, "
        f"count(*) FILTER (WHERE isfinite({c}) AND {c} < 0) AS ng{i}"
        for i, c in enumerate(NUTRIENTS)
    ),
    vals=", ".join(f"({i}, '{c}', nu{i}, na{i}, pi{i}, ni{i}, ng{i})" for i, c in enumerate(NUTRIENTS)),
)

QUARANTINE_INVALID_PRODUCTS_SQL = """
SELECT line_no, code,
       CASE WHEN {inf} THEN 'infinite_feature' ELSE 'no_features' END AS reason
FROM food_products
WHERE {inf} OR ({all_missing})
""".format(
    inf="(" + " OR ".join(f"coalesce(isinf({c}), false)" for c in FEATURES) + ")",
    all_missing=" AND ".join(f"({c} IS NULL OR isnan({c}))" for c in FEATURES),
)

FEATURE_STATS_SQL = """
WITH a AS (SELECT {aggs} FROM food_products)
SELECT slot::INT AS slot, column_name, n::BIGINT AS n, mean, stddev, mn AS min, mx AS max
FROM a, (VALUES {vals}) v(slot, column_name, n, mean, stddev, mn, mx)
""".format(
    aggs=", ".join(
        f"count({c}) FILTER (WHERE isfinite({c})) AS n{i}, avg({c}) FILTER (WHERE isfinite({c})) AS m{i}, "
        f"stddev_samp({c}) FILTER (WHERE isfinite({c})) AS s{i}, min({c}) FILTER (WHERE isfinite({c})) AS lo{i}, "
        f"max({c}) FILTER (WHERE isfinite({c})) AS hi{i}"
        for i, c in enumerate(NUTRIENTS)
    ),
    vals=", ".join(f"({i}, '{c}', n{i}, m{i}, s{i}, lo{i}, hi{i})" for i, c in enumerate(NUTRIENTS)),
)

CLUSTER_PROFILE_RAW_SQL = """
SELECT p.prediction AS cluster, count(*)::BIGINT AS lines, {means}
FROM published_labels p JOIN food_products f ON p.line_no = f.line_no
WHERE p.run_id = 5
GROUP BY p.prediction
""".format(
    means=", ".join(f"avg(f.{c}) FILTER (WHERE isfinite(f.{c})) AS mean_{c}" for c in NUTRIENTS)
)

_GRADE = (
    "CASE WHEN coalesce(regexp_replace(f.nutriscore_grade, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'missing' "
    "ELSE lower(regexp_replace(f.nutriscore_grade, '^\\s+|\\s+$', '', 'g')) END"
)

CLUSTER_GRADE_CROSSTAB_SQL = """
SELECT p.prediction AS cluster, {grade} AS grade, count(*)::BIGINT AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY p.prediction) AS share
FROM published_labels p JOIN food_products f ON p.line_no = f.line_no
WHERE p.run_id = 5
GROUP BY 1, 2
""".format(grade=_GRADE)

SEGMENT_TRANSITION_BY_GRADE_SQL = """
WITH c AS (
  SELECT run_id, cluster, (row_number() OVER (PARTITION BY run_id ORDER BY centre, cluster) - 1)::INT AS canonical
  FROM (SELECT DISTINCT run_id, cluster, centre FROM run_centres)
),
l AS (
  SELECT p.run_id, p.line_no, c.canonical
  FROM published_labels p LEFT JOIN c ON p.run_id = c.run_id AND p.prediction = c.cluster
)
SELECT {grade} AS grade, a.canonical AS segment_was, b.canonical AS segment_now, count(*)::BIGINT AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY {grade}) AS share
FROM l a JOIN l b ON a.line_no = b.line_no LEFT JOIN food_products f ON f.line_no = a.line_no
WHERE a.run_id = 4 AND b.run_id = 5
GROUP BY 1, 2, 3
""".format(grade=_GRADE)


def tag_share_sql(column: str, name: str) -> str:
    """Expected-result SQL of the per-cluster share of the tags in a comma-separated column."""
    return f"""
WITH lab AS (
  SELECT p.prediction AS cluster, f.line_no, f.{column}
  FROM published_labels p JOIN food_products f ON p.line_no = f.line_no
  WHERE p.run_id = 5
),
tot AS (SELECT cluster, count(*) AS n FROM lab GROUP BY cluster),
tags AS (
  SELECT DISTINCT cluster, line_no,
         lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) AS {name}
  FROM lab, unnest(string_split({column}, ',')) u(t)
)
SELECT tags.cluster, {name}, count(*)::BIGINT AS lines, count(*) / any_value(tot.n) AS share
FROM tags JOIN tot ON tags.cluster IS NOT DISTINCT FROM tot.cluster
WHERE {name} <> ''
GROUP BY tags.cluster, {name}
"""


CLUSTER_COUNTRY_SHARE_SQL = tag_share_sql("countries", "country")

SEGMENT_CATEGORY_SHARE_SQL = tag_share_sql("categories", "category")

APPROX_DISTINCT_CODES_BY_CREATOR_SQL = """
SELECT creator, count(*)::BIGINT AS lines, count(DISTINCT code)::DOUBLE AS distinct_codes
FROM food_products GROUP BY creator
"""

PUBLISH_SEGMENT_LOOKUP_SQL = """
WITH cur AS (SELECT run_id FROM label_runs WHERE status = 'published' ORDER BY started_at DESC, run_id DESC LIMIT 1),
j AS (
  SELECT f.code, f.line_no, p.prediction, f.product_name, f.last_modified_t
  FROM published_labels p JOIN food_products f ON p.line_no = f.line_no
  WHERE p.run_id = (SELECT run_id FROM cur)
)
SELECT code, line_no, prediction, product_name FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, line_no DESC) AS rn FROM j
) WHERE rn = 1
"""


# Kilojoules per kilocalorie, and the relative tolerance of the energy checks.
KJ_PER_KCAL = 4.184
ENERGY_TOLERANCE = 0.05

ENERGY_UNIT_CHECK_SQL = """
WITH e AS (
  SELECT line_no, code, energy_kcal_100g, energy_100g, energy_100g / energy_kcal_100g AS ratio
  FROM food_products
  WHERE isfinite(energy_kcal_100g) AND isfinite(energy_100g) AND energy_kcal_100g > 0 AND energy_100g > 0
),
c AS (
  SELECT *, CASE
    WHEN abs(ratio / {k} - 1) <= {t} THEN NULL
    WHEN abs(ratio - 1) <= {t} THEN 'kj_equals_kcal'
    WHEN abs(ratio / ({k} * 1000) - 1) <= {t} THEN 'kj_thousandfold'
    WHEN abs(ratio / ({k} / 1000) - 1) <= {t} THEN 'kcal_thousandfold'
    ELSE 'inconsistent' END AS issue
  FROM e
)
SELECT line_no, code, energy_kcal_100g, energy_100g, ratio, issue FROM c WHERE issue IS NOT NULL
""".format(k=KJ_PER_KCAL, t=ENERGY_TOLERANCE)

def _fp(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.food_products(spark, data_dir)


def dedup_products_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current line per barcode: largest last_modified_t, ties to the largest line_no."""
    fp = _fp(spark, data_dir).select("code", "line_no", "last_modified_t")
    return latest_by(fp, "code", ["last_modified_t", "line_no"], [], count_as="versions").select(
        "code", "line_no", "last_modified_t", "versions"
    )


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes on several lines, with how many distinct versions (groups of copies) they have."""
    fp = _fp(spark, data_dir)
    groups = copy_groups(
        fp.select("code", "line_no", row_digest([c for c in fp.columns if c != "line_no"], fp).alias("row")),
        ["line_no"],
        [F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi")],
    )
    per_code = groups.groupBy("code").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("lo").alias("first_line_no"),
        F.max("hi").alias("last_line_no"),
    )
    return per_code.filter(F.col("lines") >= 2)


def drop_repeated_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Lines exported twice reduced to their first copy; ``target`` gets the deduplicated export as a table."""
    fp = _fp(spark, data_dir)
    groups = copy_groups(fp, ["line_no"], [F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")])
    path = target or new_work_dir(spark, "deduplicated_export")
    groups.select(*fp.columns, "copies").write.parquet(path)
    return spark.read.parquet(path).select("line_no", "code", "last_modified_t", "copies")


def feature_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nutrient column of the extended set: missing, NaN, infinite and negative values."""
    cols = feature_set_columns(tables.feature_sets(spark, data_dir), "extended")
    fp = _fp(spark, data_dir)
    check_numeric(fp, cols)
    return quality.validation_counts(fp.select(*cols), cols, FEATURES)


def quarantine_invalid_products(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Lines unfit for segmentation, with their reason; accepted and quarantined lines are written apart.

    One scan writes both tables under ``target``, partitioned by ``outcome``
    (``accepted`` or ``quarantined``).
    """
    fp = _fp(spark, data_dir)
    reason = F.when(any_of([is_infinite(c) for c in FEATURES]), F.lit("infinite_feature")).when(
        all_of([is_missing(c) for c in FEATURES]), F.lit("no_features")
    )
    path = target or new_work_dir(spark, "catalog_screening")
    outcome = F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    screened = fp.select("*", reason.alias("reason"), outcome.alias("outcome"))
    screened.write.partitionBy("outcome").parquet(path)
    # With the schema given, a catalog without invalid lines reads as an empty table.
    found = spark.read.schema(screened.schema).parquet(path).where("outcome = 'quarantined'")
    return found.select("line_no", "code", "reason")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of each nutrient's finite values."""
    cols = feature_set_columns(tables.feature_sets(spark, data_dir), "extended")
    fp = _fp(spark, data_dir)
    check_numeric(fp, cols)
    return quality.finite_stats(fp.select(*cols), cols)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each nutrient's finite values."""
    cols = feature_set_columns(tables.feature_sets(spark, data_dir), "extended")
    fp = _fp(spark, data_dir)
    check_numeric(fp, cols)
    return quality.finite_quantiles(
        fp.select(*cols), cols, [0.01, 0.25, 0.5, 0.75, 0.99], ["p01", "p25", "p50", "p75", "p99"]
    )


def approx_distinct_codes_by_creator(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Lines and estimated distinct barcodes per contributor, from HLL sketches.

    Each task builds one sketch per creator and sketches merge before the
    shuffle, so the hot bulk-import account costs one sketch per task rather
    than a shuffle of its codes.  The sketch keeps exact hash coupons while a
    creator has few codes and switches to HLL registers (2^lg_config_k of
    them, about 0.8% relative error at 14) only for large ones, so small
    creators are counted exactly and cost little memory.
    """
    fp = _fp(spark, data_dir).select("creator", "code")
    return fp.groupBy("creator").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_config_k)).cast("double").alias("distinct_codes"),
    )


def _labelled_catalog(spark: SparkSession, data_dir: str, run: int, columns: list[str]) -> DataFrame:
    """Rows of a run that carry a line_no, joined to their catalog line (a shuffle join on line_no)."""
    labels = tables.published_labels(spark, data_dir).filter(
        (F.col("run_id") == run) & F.col("line_no").isNotNull()
    )
    fp = _fp(spark, data_dir).select("line_no", *columns)
    return labels.select("line_no", F.col("prediction").alias("cluster")).join(fp, "line_no")


def cluster_profile_raw(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Size and mean of every nutrient, in original units, for each cluster of a published labelling."""
    lab = _labelled_catalog(spark, data_dir, run, NUTRIENTS)
    return lab.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("lines"), *[F.avg(finite_or_null(c)).alias(f"mean_{c}") for c in NUTRIENTS]
    )


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _grade() -> Column:
    """The nutrition grade without regard to case and outer spaces; ``missing`` if there is none."""
    g = F.lower(_trim(F.col("nutriscore_grade")))
    return F.when(F.coalesce(g, F.lit("")) == "", F.lit("missing")).otherwise(g)


def cluster_grade_crosstab(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Lines per (cluster, nutrition grade) with the share of the cluster; grade case and spaces ignored."""
    lab = _labelled_catalog(spark, data_dir, run, ["nutriscore_grade"])
    counts = lab.groupBy("cluster", _grade().alias("grade")).agg(F.count(F.lit(1)).alias("lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "grade", "lines", share.alias("share"))


def segment_transition_by_grade(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5) -> DataFrame:
    """Which kinds of products change segment: label transitions between two runs, by nutrition grade.

    Labels are renumbered by the order of their run's centres first, so that mere
    renumbering is no change; a label without a centre is NULL.
    """
    numbers = bounded_broadcast(canonical_map(tables.run_centres(spark, data_dir)))

    def segments(run: int, name: str) -> DataFrame:
        labels = tables.published_labels(spark, data_dir).where((F.col("run_id") == run) & F.col("line_no").isNotNull())
        own = numbers.where(F.col("run_id") == run).select(F.col("cluster").alias("prediction"), F.col("canonical").alias(name))
        return labels.select("line_no", "prediction").join(own, "prediction", "left").select("line_no", name)

    pairs = segments(old_run, "segment_was").join(segments(new_run, "segment_now"), "line_no")
    graded = pairs.join(_fp(spark, data_dir).select("line_no", "nutriscore_grade"), "line_no", "left")
    counts = graded.groupBy(_grade().alias("grade"), "segment_was", "segment_now").agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("grade")))


def _tags(column: str) -> Column:
    """The different tags of a comma-separated text column, without regard to case and outer spaces."""
    # Spaces around every comma and at both ends become a plain comma, so the
    # split parts come out trimmed; empty parts are then dropped.
    text = F.lower(F.regexp_replace(F.coalesce(F.col(column), F.lit("")), r"\s*,\s*|^\s+|\s+$", ","))
    return F.array_distinct(F.array_remove(F.split(text, ","), ""))


def _tag_share(lab: DataFrame, column: str, name: str) -> DataFrame:
    """Lines per (cluster, tag) of a comma-separated text column, and their share of the cluster.

    The lines of each cluster are counted apart, one small row per cluster.
    """
    counts = (
        lab.select("cluster", F.explode(_tags(column)).alias(name)).groupBy("cluster", name).agg(F.count(F.lit(1)).alias("lines"))
    )
    totals = lab.groupBy(F.col("cluster").alias("_cluster")).agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(totals), F.col("cluster").eqNullSafe(F.col("_cluster"))).select(
        "cluster", name, "lines", (F.col("lines") / F.col("_total")).alias("share")
    )


def cluster_country_share(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Lines per (cluster, country tag) and their share of the cluster's lines."""
    return _tag_share(_labelled_catalog(spark, data_dir, run, ["countries"]), "countries", "country")


def segment_category_share(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Lines per (cluster, category tag) and their share of the cluster's lines.

    Categories are the comma-separated tags of the categories column, trimmed
    and lower-cased, each counted once per line; lines without categories
    count towards the cluster's total.
    """
    return _tag_share(_labelled_catalog(spark, data_dir, run, ["categories"]), "categories", "category")


def approx_cluster_medians(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Approximate median of each feature's finite raw values within each cluster of a labelling."""
    lab = _labelled_catalog(spark, data_dir, run, FEATURES).filter(F.col("cluster").isNotNull())
    aggs = []
    for i, c in enumerate(FEATURES):
        x = finite_or_null(c)
        aggs += [F.count(x).alias(f"n_{i}"), F.percentile_approx(x, 0.5, quality.QUANTILE_ACCURACY).alias(f"md_{i}")]
    per_cluster = lab.groupBy("cluster").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n"), F.col(f"md_{i}").alias("median"))
            for i, c in enumerate(FEATURES)
        ]
    )
    return per_cluster.select("cluster", F.explode(rows).alias("r")).select("cluster", "r.*")


def publish_segment_lookup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Barcode to segment of the latest published run, written as a table replaced as a whole."""
    run = latest_published_run_id(tables.label_runs(spark, data_dir))
    lab = _labelled_catalog(spark, data_dir, -1 if run is None else run, ["code", "last_modified_t", "product_name"])
    lookup = latest_by(
        lab.withColumnRenamed("cluster", "prediction"),
        "code",
        ["last_modified_t", "line_no"],
        ["prediction", "product_name"],
    ).select("code", "line_no", "prediction", "product_name")
    if target is None:
        target = new_work_dir(spark, "segment_lookup")
    replace_table(lookup, target)
    return spark.read.parquet(target)


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product about the most similar one of a shared category that has a better nutrition grade.

    Products are compared by their six features, each divided by its deviation.  Those with a missing or infinite
    feature, without a grade from a to e or without a category are left out.
    """
    columns = ["nutriscore_grade", "categories", *FEATURES]
    current = latest_by(_fp(spark, data_dir), "code", ["last_modified_t", "line_no"], columns)
    products = current.select("code", _grade().alias("grade"), _tags("categories").alias("tags"), *FEATURES).where(
        F.col("grade").isin(*"abcde") & (F.size("tags") > 0) & all_of([is_finite(c) for c in FEATURES])
    )
    products = materialize(products, "graded_products")
    if products.isEmpty():
        return products.selectExpr("code", "grade", "code alternative_code", "grade alternative_grade", "0D distance")
    scaler = scaler_fit(products, FEATURES)
    points = [c.alias(f"z{i}") for i, c in enumerate(scaler.scaled())]
    scaled = products.select("code", F.ascii("grade").alias("rank"), "tags", *points)
    found = nearest_better(scaled, "code", "rank", "tags", [f"z{i}" for i in range(len(FEATURES))])
    better = products.select(F.col("code").alias("nearest"), F.col("grade").alias("alternative_grade"))
    return found.join(products.select("code", "grade"), "code").join(better, "nearest").select(
        "code", "grade", F.col("nearest").alias("alternative_code"), "alternative_grade", "distance"
    )


def energy_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose two energy values disagree, with the likely unit error.

    Energy is given twice, in kcal and in kJ, and kJ is 4.184 times kcal.
    Lines with both values finite and positive are checked: a ratio near 1
    means kJ was typed as kcal, near 4184 or 1/239 a value 1000 times too
    large; any other mismatch beyond the tolerance is reported as
    inconsistent.  Consistent lines are not returned.
    """
    fp = _fp(spark, data_dir).select("line_no", "code", "energy_kcal_100g", "energy_100g")
    kcal, kj = F.col("energy_kcal_100g"), F.col("energy_100g")
    checked = fp.filter(is_finite(kcal) & is_finite(kj) & (kcal > 0) & (kj > 0)).withColumn("ratio", kj / kcal)

    def near(target: float) -> F.Column:
        return F.abs(F.col("ratio") / F.lit(target) - 1) <= F.lit(ENERGY_TOLERANCE)

    issue = (
        F.when(near(KJ_PER_KCAL), F.lit(None))
        .when(near(1.0), F.lit("kj_equals_kcal"))
        .when(near(KJ_PER_KCAL * 1000), F.lit("kj_thousandfold"))
        .when(near(KJ_PER_KCAL / 1000), F.lit("kcal_thousandfold"))
        .otherwise(F.lit("inconsistent"))
    )
    return checked.withColumn("issue", issue.cast("string")).filter(F.col("issue").isNotNull())
