"""Entry points over the extraction tables: metadata, page plans, landing, parsing, page health,
and the comparison of runs (snapshots) with each other and with the reported totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions import bodies, fold_case
from stratum.schemas import RAW_FIELDS
from stratum.sources import inputs, landing, metadata, tables
from stratum.sources.landing import PAGE_KEY, landed_responses
from stratum.sources.records import committed_records, parse_records
from stratum.workspace import job_root


def validate_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metadata response classified, with the reported total where it is valid."""
    return metadata.validate_meta(inputs.meta_calls(spark, data_dir))


def paged_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page requests of every run and shard, planned from total, page size and limit."""
    return metadata.plan_pages(inputs.meta_calls(spark, data_dir), inputs.runs(spark, data_dir))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed body of every run parsed into records with the fixed raw schema."""
    landed = landed_responses(inputs.page_responses(spark, data_dir))
    return parse_records(landed, keep=("run_id", "shard", "page"))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-NULL records (from malformed bodies, '{}' or all-null objects) with their page."""
    landed = landed_responses(inputs.page_responses(spark, data_dir))
    recs = parse_records(landed, keep=("run_id", "shard", "page", "response_id"))
    return recs.where(bodies.record_all_null()).select("run_id", "shard", "page", "response_id")


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot be landed, with the reason; written with their bodies to a
    quarantine table, which is returned without the body column."""
    pages = inputs.page_responses(spark, data_dir)
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~bodies.is_json_array(F.col("body")), F.lit("malformed"))
    )
    bad = pages.select(
        "response_id", "run_id", "shard", "page", "status", reason.alias("reason"), "body"
    ).where(F.col("reason").isNotNull())
    path = f"{job_root(spark, data_dir, 'quarantine_pages')}/quarantine"
    tables.overwrite(bad, path)
    return tables.read(spark, path).drop("body")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field name: records carrying a field outside the raw schema ('unknown') or lacking a raw
    field ('missing'; a JSON null counts as present)."""
    pages = inputs.page_responses(spark, data_dir).where(F.col("status") == 200)
    objs = pages.select(F.explode(bodies.json_object_keys_array(F.col("body"))).alias("o")).where(
        F.col("o").isNotNull()
    )
    keys = objs.select(F.map_keys("o").alias("k"))
    raw = F.array(*[F.lit(f) for f in RAW_FIELDS])

    def tagged(fields, kind: str):
        return F.transform(fields, lambda f: F.struct(f.alias("field"), F.lit(kind).alias("kind")))

    found = F.concat(tagged(F.array_except("k", raw), "unknown"), tagged(F.array_except(raw, "k"), "missing"))
    return keys.select(F.inline(found)).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("records"))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its completeness flag and the size and health of its landed pages."""
    runs = inputs.runs(spark, data_dir)
    landed = landed_responses(inputs.page_responses(spark, data_dir))
    arr = bodies.listing_array(F.col("body"))
    per_page = landed.select("run_id", arr.alias("a"))
    stats = per_page.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_pages"),
        F.count_if(F.col("a").isNotNull() & (F.size("a") == 0)).alias("empty_pages"),
        F.count_if(F.col("a").isNull()).alias("malformed_pages"),
        F.sum(F.when(F.col("a").isNotNull(), F.size("a")).otherwise(0)).alias("records"),
    )
    zero = F.lit(0).cast("bigint")
    return runs.select("run_id", "snapshot_id", "committed").join(stats, "run_id", "left").select(
        "run_id",
        "snapshot_id",
        "committed",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in
          ("landed_pages", "empty_pages", "malformed_pages", "records")],
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run and validly reported shard: reported total against landed records."""
    runs = inputs.runs(spark, data_dir)
    decided = metadata.deciding_calls(inputs.meta_calls(spark, data_dir)).where("valid")
    committed = runs.where("committed").select("run_id")
    shards = decided.join(committed, "run_id", "left_semi").select(
        "run_id", "shard", F.col("total").alias("reported")
    )
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id", "shard"))
    counted = records.groupBy("run_id", "shard").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids")
    )
    zero = F.lit(0).cast("bigint")
    out = shards.join(counted, ["run_id", "shard"], "left").select(
        "run_id",
        "shard",
        F.col("reported").cast("bigint").alias("reported"),
        F.coalesce(F.col("records").cast("bigint"), zero).alias("records"),
        F.coalesce(F.col("distinct_ids").cast("bigint"), zero).alias("distinct_ids"),
    )
    return out.withColumn(
        "matched", (F.col("distinct_ids") == F.col("reported")) & (F.col("records") == F.col("reported"))
    )


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and status: responses, distinct pages, and pages requested twice or more."""
    pages = inputs.page_responses(spark, data_dir)
    per_page = pages.groupBy("run_id", "status", "shard", "page").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("run_id", "status").agg(
        F.sum("n").cast("bigint").alias("responses"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("n") >= 2).alias("repeated"),
    )


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run with responses: how many, over how long since the run started, and the rate."""
    pages = inputs.page_responses(spark, data_dir)
    per_run = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last")
    )
    runs = inputs.runs(spark, data_dir).select("run_id", "started_at")
    secs = (F.unix_micros("last") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return per_run.join(runs, "run_id").select(
        "run_id",
        "responses",
        secs.alias("seconds"),
        F.when(secs != 0, F.col("responses") / secs).alias("responses_per_second"),
    )


def _committed_pairs(runs: DataFrame) -> DataFrame:
    """(run_id, previous_run_id) of consecutive committed runs in snapshot order (one row per run)."""
    w = Window.orderBy("snapshot_id")
    return (
        runs.where("committed")
        .select("run_id", "snapshot_id")
        .withColumn("previous_run_id", F.lag("run_id").over(w))
        .where(F.col("previous_run_id").isNotNull())
        .select("run_id", "previous_run_id")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consecutive pair of committed runs: ids added, removed, or whose records changed.

    No join of the two snapshots is needed: every distinct (id, record) of a run is tagged with
    the comparison(s) it takes part in (as the later run of one pair and the earlier of the next),
    and two grouped aggregations decide, per id, whether both sides hold the same set of records.
    """
    runs = inputs.runs(spark, data_dir)
    pairs = inputs.checked_broadcast(_committed_pairs(runs))
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    # A record is compared through the SHA-256 of its canonical JSON (NULL fields are left out
    # and '' is kept, so the text is exact): 32 bytes per record cross the shuffles, not the record.
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*RAW_FIELDS)), 256))
    recs = records.where(F.col("id").isNotNull()).select(
        "run_id", "id", fingerprint.alias("rec")
    ).distinct()
    later = recs.join(pairs, "run_id").select(
        F.col("run_id").alias("pair"), "id", "rec", F.lit(1).alias("side")
    )
    earlier = recs.join(pairs.withColumnRenamed("run_id", "pair"), F.col("run_id") == F.col("previous_run_id")).select(
        "pair", "id", "rec", F.lit(2).alias("side")
    )
    per_rec = later.unionByName(earlier).groupBy("pair", "id", "rec").agg(F.bit_or("side").alias("s"))
    per_id = per_rec.groupBy("pair", "id").agg(
        F.bit_or("s").alias("present"), F.max(F.col("s") != 3).alias("differs")
    )
    change = (
        F.when(F.col("present") == 1, "added")
        .when(F.col("present") == 2, "removed")
        .when(F.col("differs"), "changed")
    )
    return (
        per_id.select(F.col("pair").alias("run_id"), "id", change.alias("change"))
        .where(F.col("change").isNotNull())
        .join(pairs, "run_id")
        .select("run_id", "previous_run_id", "id", "change")
    )


def type_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run: each lower-cased type's record count and share of the run's records."""
    runs = inputs.runs(spark, data_dir)
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    counted = records.groupBy("run_id", fold_case("brewery_type").alias("brewery_type")).agg(
        F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("run_id")
    return counted.withColumn("share", F.col("records") / F.sum("records").over(w))


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts for every committed snapshot, written partitioned by snapshot_id."""
    runs = inputs.runs(spark, data_dir)
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    per_run = (
        records.select("run_id", fold_case("city").alias("city"), fold_case("brewery_type").alias("brewery_type"))
        .withColumn("city", F.when(F.col("city") != "", F.col("city")))
        .groupBy("run_id", "city", "brewery_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    snaps = inputs.checked_broadcast(runs.where("committed").select("run_id", "snapshot_id"))
    hist = per_run.join(snaps, "run_id").select("run_id", "snapshot_id", "city", "brewery_type", "count")
    path = f"{job_root(spark, data_dir, 'gold_history')}/gold_history"
    tables.overwrite(hist, path, partition_by=["snapshot_id"])
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("snapshot_id", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("brewery_type", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
    return tables.read(spark, path, schema)


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the chosen response of every planned page under its run's snapshot folder and mark
    complete snapshots; returns the landed pages with their response ids."""
    return _land(spark, data_dir, "land_snapshot")[0]


def extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: planned and landed pages, completeness and metadata failure; lands the pages."""
    return _land(spark, data_dir, "extract_run")[1]


def _land(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    runs = inputs.runs(spark, data_dir)
    meta = inputs.meta_calls(spark, data_dir)
    responses = inputs.page_responses(spark, data_dir)
    planned = metadata.plan_pages(meta, runs)
    chosen = landed_responses(responses)
    narrow = chosen.select(*PAGE_KEY, "response_id")
    landed = planned.join(narrow, PAGE_KEY)
    unplanned = narrow.join(planned, PAGE_KEY, "left_anti").select("response_id")
    bodies_of_plan = chosen.join(inputs.checked_broadcast(unplanned), "response_id", "left_anti")
    snaps = runs.select("run_id", "snapshot_id")
    report = run_report(runs, meta, planned, landed)
    complete = [r["snapshot_id"] for r in report.where("complete").join(snaps, "run_id").select("snapshot_id").collect()]
    root = f"{job_root(spark, data_dir, job)}/landing"
    landing.land_pages(bodies_of_plan.join(snaps, "run_id").select("snapshot_id", "body"), root, complete)
    pages = landed.join(snaps, "run_id").select("run_id", "snapshot_id", "shard", "page", "response_id")
    return pages, report


def run_report(runs: DataFrame, meta: DataFrame, planned: DataFrame, landed: DataFrame) -> DataFrame:
    """Per run: planned_pages, landed_pages, complete, failed (any invalid shard metadata)."""
    validity = metadata.deciding_calls(meta).groupBy("run_id").agg(F.bool_and("valid").alias("ok"))
    p = planned.groupBy("run_id").agg(F.count(F.lit(1)).alias("planned_pages"))
    land = landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed_pages"))
    zero = F.lit(0).cast("bigint")
    out = (
        runs.select("run_id")
        .join(validity, "run_id", "left")
        .join(p, "run_id", "left")
        .join(land, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("planned_pages", zero).alias("planned_pages"),
            F.coalesce("landed_pages", zero).alias("landed_pages"),
            (~F.coalesce("ok", F.lit(True))).alias("failed"),
        )
    )
    complete = (F.col("planned_pages") > 0) & (F.col("landed_pages") == F.col("planned_pages")) & ~F.col("failed")
    return out.select("run_id", "planned_pages", "landed_pages", complete.alias("complete"), "failed")


def _gold_per_run(records: DataFrame) -> DataFrame:
    """Counts per (run_id, city, brewery_type) of cleansed records; '' city counts as NULL."""
    city = fold_case("city")
    return records.select(
        "run_id", F.when(city != "", city).alias("city"), fold_case("brewery_type").alias("brewery_type")
    ).groupBy("run_id", "city", "brewery_type").agg(F.count(F.lit(1)).alias("count"))


def gold_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold groups whose count changed between consecutive committed snapshots.

    One row per (run, city, type) whose count differs from the previous committed run's, with
    both counts (0 where the group is absent on one side). Each run's counts are tagged with the
    comparisons they take part in and summed per group, so no snapshot is joined to another.
    """
    runs = inputs.runs(spark, data_dir)
    pairs = inputs.checked_broadcast(_committed_pairs(runs))
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    per_run = _gold_per_run(records)
    later = per_run.join(pairs, "run_id").select(
        F.col("run_id").alias("pair"), "city", "brewery_type", F.col("count").alias("now"),
        F.lit(0).cast("bigint").alias("before"))
    earlier = per_run.join(
        pairs.withColumnRenamed("run_id", "pair"), F.col("run_id") == F.col("previous_run_id")
    ).select("pair", "city", "brewery_type", F.lit(0).cast("bigint").alias("now"), F.col("count").alias("before"))
    summed = later.unionByName(earlier).groupBy("pair", "city", "brewery_type").agg(
        F.sum("before").cast("bigint").alias("previous_count"), F.sum("now").cast("bigint").alias("count")
    )
    return (
        summed.where(F.col("previous_count") != F.col("count"))
        .join(pairs.withColumnRenamed("run_id", "pair"), "pair")
        .select(F.col("pair").alias("run_id"), "previous_run_id", "city", "brewery_type",
                "previous_count", "count")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run and raw field: records, how many are NULL and how many are ''.

    All 16 fields are counted in one aggregation per run (no per-field jobs).
    """
    runs = inputs.runs(spark, data_dir)
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in RAW_FIELDS:
        aggs += [F.count_if(F.col(f).isNull()).alias(f"{f}__n"), F.count_if(F.col(f) == "").alias(f"{f}__e")]
    wide = records.groupBy("run_id").agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__n`, `{f}__e`" for f in RAW_FIELDS)
    return wide.selectExpr(
        "run_id", "records", f"stack({len(RAW_FIELDS)}, {pairs}) as (field, nulls, empties)"
    ).select("run_id", "field", F.col("records").cast("bigint").alias("records"),
             F.col("nulls").cast("bigint").alias("nulls"), F.col("empties").cast("bigint").alias("empties"))


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

# The landed response per (run, shard, page) and its records; a body that is not a valid JSON
# array yields one record with every field NULL.
LANDED_RECORDS_SQL = """
WITH landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, shard, page
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM page_responses WHERE status = 200) WHERE rn = 1),
checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok FROM landed),
records AS (
  SELECT run_id, shard, page, response_id, e.value AS rec
  FROM checked, json_each(CASE WHEN ok THEN checked.body ELSE '[]' END) AS e
  UNION ALL
  SELECT run_id, shard, page, response_id, NULL::JSON AS rec FROM checked WHERE NOT ok)
SELECT run_id, shard, page, response_id,
  json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.name') AS name,
  json_extract_string(rec, '$.brewery_type') AS brewery_type,
  json_extract_string(rec, '$.address_1') AS address_1, json_extract_string(rec, '$.address_2') AS address_2,
  json_extract_string(rec, '$.address_3') AS address_3, json_extract_string(rec, '$.city') AS city,
  json_extract_string(rec, '$.state_province') AS state_province,
  json_extract_string(rec, '$.postal_code') AS postal_code, json_extract_string(rec, '$.country') AS country,
  json_extract_string(rec, '$.longitude') AS longitude, json_extract_string(rec, '$.latitude') AS latitude,
  json_extract_string(rec, '$.phone') AS phone, json_extract_string(rec, '$.website_url') AS website_url,
  json_extract_string(rec, '$.state') AS state, json_extract_string(rec, '$.street') AS street
FROM records
"""

PARSED_LANDED_RECORDS_SQL = f"""
SELECT run_id, shard, page, id, name, brewery_type, address_1, address_2, address_3, city,
       state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
FROM ({LANDED_RECORDS_SQL})
"""

META_OUTCOMES_SQL = """
SELECT call_id, run_id, shard,
  CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
       WHEN NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 'not_object'
       WHEN NOT json_exists(body, '$.total') THEN 'no_total'
       WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
         OR (json_type(body, '$.total') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(body, '$.total'), '[+-]?[0-9]+')) THEN 'ok'
       ELSE 'bad_total' END AS outcome,
  CASE WHEN status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
        AND (json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
             OR (json_type(body, '$.total') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(body, '$.total'), '[+-]?[0-9]+')))
       THEN TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) END AS total
FROM meta_calls
"""

PLANNED_PAGES_SQL = f"""
WITH calls AS ({META_OUTCOMES_SQL}),
timed AS (SELECT c.*, m.called_at FROM calls c JOIN meta_calls m USING (call_id)),
deciding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, shard
                                              ORDER BY called_at DESC, call_id DESC) AS rn
                 FROM timed) WHERE rn = 1),
good_runs AS (SELECT run_id FROM deciding GROUP BY run_id HAVING bool_and(outcome = 'ok')),
shards AS (
  SELECT d.run_id, d.shard, r.per_page,
         CASE WHEN r.page_limit > 0 THEN r.page_limit
              WHEN d.total > 0 THEN (d.total + r.per_page - 1) // r.per_page ELSE 0 END AS n
  FROM deciding d JOIN good_runs g USING (run_id) JOIN extraction_runs r USING (run_id))
SELECT run_id, shard, p.page::BIGINT AS page, ((p.page - 1) * per_page)::BIGINT AS start_offset,
       (p.page * per_page)::BIGINT AS end_offset
FROM shards, range(1, n + 1) AS p(page)
WHERE n > 0
"""

RUN_TOTALS_SQL = f"""
WITH calls AS ({META_OUTCOMES_SQL}),
timed AS (SELECT c.*, m.called_at FROM calls c JOIN meta_calls m USING (call_id)),
deciding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, shard
                                              ORDER BY called_at DESC, call_id DESC) AS rn
                 FROM timed) WHERE rn = 1),
totals AS (SELECT run_id, CASE WHEN bool_and(outcome = 'ok') THEN sum(total) END AS total
           FROM deciding GROUP BY run_id)
SELECT r.run_id, t.total::BIGINT AS total, coalesce(t.total > 0, false) AS passed
FROM extraction_runs r LEFT JOIN totals t USING (run_id)
"""

MALFORMED_RECORDS_SQL = f"""
SELECT run_id, shard, page, response_id FROM ({LANDED_RECORDS_SQL})
WHERE id IS NULL AND name IS NULL AND brewery_type IS NULL AND address_1 IS NULL
  AND address_2 IS NULL AND address_3 IS NULL AND city IS NULL AND state_province IS NULL
  AND postal_code IS NULL AND country IS NULL AND longitude IS NULL AND latitude IS NULL
  AND phone IS NULL AND website_url IS NULL AND state IS NULL AND street IS NULL
"""

PAGE_HEALTH_PER_RUN_SQL = """
WITH landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, shard, page
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM page_responses WHERE status = 200) WHERE rn = 1),
checked AS (
  SELECT run_id, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
              THEN json_array_length(CASE WHEN json_valid(body) THEN body ELSE '[]' END) END AS n
  FROM landed),
stats AS (
  SELECT run_id, count(*) AS landed_pages, count(*) FILTER (WHERE ok AND n = 0) AS empty_pages,
         count(*) FILTER (WHERE NOT ok) AS malformed_pages, coalesce(sum(n), 0) AS records
  FROM checked GROUP BY run_id)
SELECT r.run_id, r.snapshot_id, r.committed,
       coalesce(s.landed_pages, 0)::BIGINT AS landed_pages, coalesce(s.empty_pages, 0)::BIGINT AS empty_pages,
       coalesce(s.malformed_pages, 0)::BIGINT AS malformed_pages, coalesce(s.records, 0)::BIGINT AS records
FROM extraction_runs r LEFT JOIN stats s USING (run_id)
"""

FETCHES_PER_RUN_AND_STATUS_SQL = """
WITH per_page AS (
  SELECT run_id, status, shard, page, count(*) AS n FROM page_responses GROUP BY ALL)
SELECT run_id, status, sum(n)::BIGINT AS responses, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeated
FROM per_page GROUP BY run_id, status
"""

RUN_FETCH_RATE_SQL = """
WITH per_run AS (SELECT run_id, count(*) AS responses, max(fetched_at) AS last
                 FROM page_responses GROUP BY run_id)
SELECT p.run_id, p.responses::BIGINT AS responses,
       (epoch_us(p.last) - epoch_us(r.started_at)) / 1e6 AS seconds,
       CASE WHEN epoch_us(p.last) <> epoch_us(r.started_at)
            THEN p.responses / ((epoch_us(p.last) - epoch_us(r.started_at)) / 1e6) END
         AS responses_per_second
FROM per_run p JOIN extraction_runs r USING (run_id)
"""

UNUSABLE_RESPONSES_SQL = """
SELECT response_id, run_id, shard, page, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS reason
FROM page_responses
WHERE status <> 200 OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
"""

REPORTED_VS_LANDED_SQL = f"""
WITH calls AS ({META_OUTCOMES_SQL}),
timed AS (SELECT c.*, m.called_at FROM calls c JOIN meta_calls m USING (call_id)),
deciding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, shard
                                              ORDER BY called_at DESC, call_id DESC) AS rn
                 FROM timed) WHERE rn = 1),
shards AS (SELECT d.run_id, d.shard, d.total AS reported FROM deciding d
           JOIN extraction_runs r USING (run_id) WHERE r.committed AND d.outcome = 'ok'),
counted AS (SELECT run_id, shard, count(*) AS records, count(DISTINCT id) AS distinct_ids
            FROM ({LANDED_RECORDS_SQL}) GROUP BY run_id, shard)
SELECT s.run_id, s.shard, s.reported::BIGINT AS reported,
       coalesce(c.records, 0)::BIGINT AS records, coalesce(c.distinct_ids, 0)::BIGINT AS distinct_ids,
       coalesce(c.distinct_ids, 0) = s.reported AND coalesce(c.records, 0) = s.reported AS matched
FROM shards s LEFT JOIN counted c USING (run_id, shard)
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH recs AS (
  SELECT DISTINCT r.run_id, l.id,
         struct_pack(id := l.id, name := l.name, brewery_type := l.brewery_type, address_1 := l.address_1,
                     address_2 := l.address_2, address_3 := l.address_3, city := l.city,
                     state_province := l.state_province, postal_code := l.postal_code,
                     country := l.country, longitude := l.longitude, latitude := l.latitude,
                     phone := l.phone, website_url := l.website_url, state := l.state,
                     street := l.street)::VARCHAR AS rec
  FROM ({LANDED_RECORDS_SQL}) l JOIN extraction_runs r USING (run_id)
  WHERE r.committed AND l.id IS NOT NULL),
pairs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY snapshot_id) AS previous_run_id
  FROM extraction_runs WHERE committed),
cur AS (SELECT p.run_id, p.previous_run_id, r.id, r.rec FROM pairs p JOIN recs r USING (run_id)
        WHERE p.previous_run_id IS NOT NULL),
prev AS (SELECT p.run_id, p.previous_run_id, r.id, r.rec FROM pairs p
         JOIN recs r ON r.run_id = p.previous_run_id),
ids AS (
  SELECT run_id, previous_run_id, id,
         bool_or(side = 1) AS in_cur, bool_or(side = 2) AS in_prev
  FROM (SELECT *, 1 AS side FROM cur UNION ALL SELECT *, 2 AS side FROM prev) GROUP BY ALL),
diff AS (
  SELECT run_id, id FROM (
    (SELECT run_id, id, rec FROM cur EXCEPT SELECT run_id, id, rec FROM prev)
    UNION ALL
    (SELECT run_id, id, rec FROM prev EXCEPT SELECT run_id, id, rec FROM cur)) GROUP BY ALL)
SELECT i.run_id, i.previous_run_id, i.id,
       CASE WHEN i.in_cur AND NOT i.in_prev THEN 'added'
            WHEN i.in_prev AND NOT i.in_cur THEN 'removed' ELSE 'changed' END AS change
FROM ids i LEFT JOIN diff d USING (run_id, id)
WHERE NOT (i.in_cur AND i.in_prev) OR d.id IS NOT NULL
"""

FIELD_FILL_RATES_SQL = f"""
WITH recs AS (SELECT l.* FROM ({LANDED_RECORDS_SQL}) l JOIN extraction_runs r USING (run_id)
              WHERE r.committed)
""" + "\nUNION ALL\n".join(
    f"SELECT run_id, '{f}' AS field, count(*)::BIGINT AS records, "
    f"count(*) FILTER (WHERE {f} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE {f} = '')::BIGINT AS empties FROM recs GROUP BY run_id"
    for f in RAW_FIELDS
)

RECORD_FIELD_DRIFT_SQL = f"""
WITH ok AS (SELECT body FROM page_responses
            WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
objs AS (SELECT e.value AS rec FROM ok, json_each(ok.body) AS e WHERE json_type(e.value) = 'OBJECT'),
keyed AS (SELECT json_keys(rec) AS k FROM objs),
raw AS (SELECT unnest([{", ".join(f"'{f}'" for f in RAW_FIELDS)}]) AS field),
unknown AS (SELECT f AS field, 'unknown' AS kind, count(*)::BIGINT AS records
            FROM (SELECT DISTINCT row_number() OVER () AS r, unnest(k) AS f FROM keyed)
            WHERE f NOT IN (SELECT field FROM raw) GROUP BY f),
missing AS (SELECT raw.field, 'missing' AS kind, count(*)::BIGINT AS records
            FROM keyed, raw WHERE NOT list_contains(k, raw.field) GROUP BY raw.field)
SELECT * FROM unknown UNION ALL SELECT * FROM missing
"""

NEWEST_COMMITTED_RUN_SQL = """
SELECT run_id, snapshot_id FROM extraction_runs WHERE committed ORDER BY snapshot_id DESC LIMIT 1
"""

# Every record of every status-200 response (no choice among repeated fetches), as a stream of the
# responses appends them.
ALL_OK_RESPONSE_RECORDS_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok
  FROM page_responses WHERE status = 200),
records AS (
  SELECT response_id, run_id, shard, page, e.value AS rec
  FROM checked, json_each(CASE WHEN ok THEN checked.body ELSE '[]' END) AS e
  UNION ALL
  SELECT response_id, run_id, shard, page, NULL::JSON AS rec FROM checked WHERE NOT ok)
SELECT response_id, run_id, shard, page,
  json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.name') AS name,
  json_extract_string(rec, '$.brewery_type') AS brewery_type,
  json_extract_string(rec, '$.address_1') AS address_1, json_extract_string(rec, '$.address_2') AS address_2,
  json_extract_string(rec, '$.address_3') AS address_3, json_extract_string(rec, '$.city') AS city,
  json_extract_string(rec, '$.state_province') AS state_province,
  json_extract_string(rec, '$.postal_code') AS postal_code, json_extract_string(rec, '$.country') AS country,
  json_extract_string(rec, '$.longitude') AS longitude, json_extract_string(rec, '$.latitude') AS latitude,
  json_extract_string(rec, '$.phone') AS phone, json_extract_string(rec, '$.website_url') AS website_url,
  json_extract_string(rec, '$.state') AS state, json_extract_string(rec, '$.street') AS street
FROM records
"""

LANDED_PLANNED_PAGES_SQL = f"""
WITH planned AS ({PLANNED_PAGES_SQL}),
chosen AS (SELECT * FROM (SELECT run_id, shard, page, response_id, row_number() OVER (
             PARTITION BY run_id, shard, page ORDER BY fetched_at DESC, response_id DESC) AS rn
           FROM page_responses WHERE status = 200) WHERE rn = 1)
SELECT p.run_id, r.snapshot_id, p.shard, p.page, c.response_id
FROM planned p JOIN chosen c USING (run_id, shard, page) JOIN extraction_runs r USING (run_id)
"""

EXTRACTION_REPORT_SQL = f"""
WITH calls AS ({META_OUTCOMES_SQL}),
timed AS (SELECT c.*, m.called_at FROM calls c JOIN meta_calls m USING (call_id)),
deciding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, shard
                                              ORDER BY called_at DESC, call_id DESC) AS rn
                 FROM timed) WHERE rn = 1),
validity AS (SELECT run_id, bool_and(outcome = 'ok') AS ok FROM deciding GROUP BY run_id),
planned AS (SELECT run_id, count(*) AS n FROM ({PLANNED_PAGES_SQL}) GROUP BY run_id),
landed AS (SELECT run_id, count(*) AS n FROM ({LANDED_PLANNED_PAGES_SQL}) GROUP BY run_id)
SELECT r.run_id, coalesce(p.n, 0)::BIGINT AS planned_pages, coalesce(l.n, 0)::BIGINT AS landed_pages,
       coalesce(p.n, 0) > 0 AND coalesce(l.n, 0) = coalesce(p.n, 0) AND coalesce(v.ok, true) AS complete,
       NOT coalesce(v.ok, true) AS failed
FROM extraction_runs r LEFT JOIN validity v USING (run_id) LEFT JOIN planned p USING (run_id)
     LEFT JOIN landed l USING (run_id)
"""

DUPLICATE_IDS_PER_RUN_SQL = f"""
SELECT run_id, id, count(*)::BIGINT AS count FROM ({LANDED_RECORDS_SQL})
GROUP BY run_id, id HAVING count(*) > 1
"""
