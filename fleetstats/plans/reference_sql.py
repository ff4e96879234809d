"""Reference SQL for DuckDB stating what each report returns, used to check the Spark plans.

Each constant is one DuckDB statement over views named after the tables
(``drive_days``, ``drive_log_raw``). It restates a report's rules directly -
windows and exact sorts where the Spark plan uses partial aggregates or
sketches - so comparing the two checks the plan's semantics. Approximate
quartiles are stated as the value at 1-based rank ``ceil(p * n)``, which is
what the sketch returns while a group holds fewer values than its accuracy.
"""

from __future__ import annotations

# Canonical observation rows, following the normalization rules of the curated history.
OBSERVATIONS = r"""
SELECT
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
       THEN try_cast(date AS TIMESTAMP) END AS date,
  serial_number,
  model,
  try_cast(failure.member0 AS INTEGER) AS failure,
  try_cast(vault_id.member0 AS INTEGER) AS vault_id,
  CASE WHEN isnan(s9_power_on_hours.member0) THEN NULL ELSE s9_power_on_hours.member0 END AS s9_power_on_hours
FROM drive_days
"""

# Landing lines typed by the ingest rules, with their file, line number and arrival.
TYPED_LANDING = r"""
SELECT
  drop_file, line_no, arrived_at,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
       THEN try_cast(date AS TIMESTAMP) END AS date,
  CASE WHEN serial_number <> '' THEN serial_number END AS serial_number,
  CASE WHEN model <> '' THEN model END AS model,
  CASE WHEN regexp_full_match(trim(failure), '[+-]?[0-9]+') THEN try_cast(trim(failure) AS INTEGER) END AS failure,
  CASE WHEN regexp_full_match(trim(vault_id), '[+-]?[0-9]+') THEN try_cast(trim(vault_id) AS INTEGER) END AS vault_id,
  CASE WHEN regexp_full_match(trim(s9_power_on_hours), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN try_cast(trim(s9_power_on_hours) AS DOUBLE) END AS s9_power_on_hours
FROM drive_log_raw
"""

_NEWEST_FIRST = (
    "date DESC NULLS LAST, failure DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST, "
    "model ASC NULLS LAST, vault_id ASC NULLS LAST"
)

_LAST_READINGS = f"""
last_readings AS (
  SELECT * FROM obs
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY {_NEWEST_FIRST}) = 1
)"""

_DAY_VAULT_COUNTS = """
counts AS (
  SELECT CAST(date AS DATE) AS day, vault_id, count(*) AS failure_count
  FROM obs WHERE failure = 1 AND date IS NOT NULL
  GROUP BY ALL
)"""

DAILY_VAULT_FAILURES = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT strftime(day, '%d-%m-%Y') AS date, vault_id, failure_count
FROM counts WHERE failure_count IN (2, 3, 4)
ORDER BY day, vault_id NULLS LAST
"""

DAILY_VAULT_FAILURES_ISO = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT strftime(day, '%Y-%m-%d') AS date, vault_id, failure_count
FROM counts WHERE failure_count IN (2, 3, 4)
ORDER BY day, vault_id NULLS LAST
"""

DAILY_VAULT_FAILURES_BY_COUNT = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT vault_id, day AS date, failure_count
FROM counts WHERE failure_count IN (2, 3, 4)
ORDER BY failure_count DESC, day, vault_id NULLS LAST
"""

COUNT_BY_DAY_VAULT = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT day, vault_id, failure_count FROM counts ORDER BY day, vault_id NULLS LAST
"""

FAILURE_COUNT_HISTOGRAM = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT failure_count, count(*) AS vault_days FROM counts GROUP BY failure_count ORDER BY failure_count
"""

VAULT_DAY_FAILURE_CLUSTERS = f"""
WITH obs AS ({OBSERVATIONS}),
days AS (
  SELECT CAST(date AS DATE) AS day, vault_id, count(*) FILTER (WHERE failure = 1) AS failure_count
  FROM obs WHERE date IS NOT NULL AND vault_id IS NOT NULL GROUP BY ALL
),
rated AS (
  SELECT *, sum(failure_count) OVER (PARTITION BY vault_id) / count(*) OVER (PARTITION BY vault_id) AS expected
  FROM days
),
tested AS (
  SELECT day, vault_id, failure_count, expected,
         greatest(0.0, 1.0 - list_sum(list_transform(range(0, failure_count),
                                                     lambda i: exp(-expected + i * ln(expected) - lgamma(i + 1))))) AS p_value
  FROM rated WHERE failure_count >= 2
)
SELECT * FROM tested WHERE p_value < 0.001 ORDER BY day, vault_id
"""

DAILY_FLEET_CENSUS = f"""
WITH obs AS ({OBSERVATIONS})
SELECT CAST(date AS DATE) AS day, count(*) AS readings, count(DISTINCT serial_number) AS disks,
       count(*) FILTER (WHERE failure = 1) AS failures
FROM obs WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DAILY_TOP_VAULT = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT day, vault_id, failure_count FROM counts
QUALIFY failure_count = max(failure_count) OVER (PARTITION BY day)
ORDER BY day, vault_id NULLS LAST
"""

WEEKLY_VAULT_FAILURES = f"""
WITH obs AS ({OBSERVATIONS})
SELECT CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_start, vault_id, count(*) AS failure_count
FROM obs WHERE failure = 1 AND date IS NOT NULL GROUP BY ALL ORDER BY 1, 2 NULLS LAST
"""

MODEL_DAILY_FAILURES = f"""
WITH obs AS ({OBSERVATIONS})
SELECT CAST(date AS DATE) AS day, model, count(*) AS failure_count
FROM obs WHERE failure = 1 AND date IS NOT NULL GROUP BY ALL ORDER BY 1, 2 NULLS LAST
"""

VAULT_FAILURE_RUNS = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS},
labelled AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY vault_id ORDER BY day) AS INTEGER) AS run
  FROM counts WHERE vault_id IS NOT NULL
)
SELECT vault_id, min(day) AS run_start, max(day) AS run_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(failure_count) AS BIGINT) AS failures
FROM labelled GROUP BY vault_id, run HAVING count(*) >= 2 ORDER BY 1, 2
"""

DISK_LIFECYCLE = f"""
WITH obs AS ({OBSERVATIONS}),
numbered AS (
  SELECT *, CAST(date AS DATE) AS day,
         row_number() OVER (PARTITION BY serial_number ORDER BY {_NEWEST_FIRST}) AS rn
  FROM obs WHERE serial_number IS NOT NULL
)
SELECT serial_number, min(day) AS first_day, max(day) AS last_day, count(*) AS readings,
       count(DISTINCT day) AS days_observed, count(*) FILTER (WHERE failure = 1) AS failure_readings,
       max(failure) FILTER (WHERE rn = 1) AS last_failure, max(vault_id) FILTER (WHERE rn = 1) AS last_vault_id
FROM numbered GROUP BY serial_number ORDER BY serial_number
"""


def _rank_quartile(p: float) -> str:
    return f"list_sort(list(s9_power_on_hours) FILTER (WHERE s9_power_on_hours IS NOT NULL))" \
        f"[CAST(greatest(1, ceil({p} * count(s9_power_on_hours))) AS BIGINT)]"


_APPROX_STATS = f"""
  min(s9_power_on_hours) AS "min",
  {_rank_quartile(0.25)} AS "25th_percentile",
  {_rank_quartile(0.5)} AS "50th_percentile",
  {_rank_quartile(0.75)} AS "75th_percentile",
  max(s9_power_on_hours) AS "max" """

_EXACT_STATS = """
  min(s9_power_on_hours) AS "min",
  quantile_cont(s9_power_on_hours, 0.25) AS "25th_percentile",
  quantile_cont(s9_power_on_hours, 0.5) AS "50th_percentile",
  quantile_cont(s9_power_on_hours, 0.75) AS "75th_percentile",
  max(s9_power_on_hours) AS "max" """

POWER_ON_HOURS_SUMMARY = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS},
stats AS (
  SELECT CAST(failure AS BIGINT) AS failure, {_APPROX_STATS}, count(s9_power_on_hours) AS "count"
  FROM last_readings WHERE failure IN (0, 1) GROUP BY failure
)
SELECT c.failure, s."min", s."25th_percentile", s."50th_percentile", s."75th_percentile", s."max",
       coalesce(s."count", 0) AS "count"
FROM (VALUES (1::BIGINT, 0), (0::BIGINT, 1)) AS c(failure, pos) LEFT JOIN stats s USING (failure)
ORDER BY c.pos
"""

POWER_ON_HOURS_SUMMARY_EXACT = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS},
stats AS (
  SELECT CAST(failure AS BIGINT) AS failure, {_EXACT_STATS}, count(*) AS "count"
  FROM last_readings WHERE failure IN (0, 1) GROUP BY failure
)
SELECT c.failure, s."min", s."25th_percentile", s."50th_percentile", s."75th_percentile", s."max",
       coalesce(s."count", 0) AS "count"
FROM (VALUES (1::BIGINT, 0), (0::BIGINT, 1)) AS c(failure, pos) LEFT JOIN stats s USING (failure)
ORDER BY c.pos
"""

LATEST_OBSERVATION = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS}
SELECT * FROM last_readings ORDER BY serial_number NULLS LAST
"""

NUMBER_OBSERVATIONS = f"""
WITH obs AS ({OBSERVATIONS})
SELECT *, CAST(row_number() OVER (PARTITION BY serial_number ORDER BY {_NEWEST_FIRST}) AS INTEGER) AS rank
FROM obs
"""

FAILED_DISK_HOURS = f"""
WITH obs AS ({OBSERVATIONS})
SELECT model, count(*) AS failures, count(s9_power_on_hours) AS hours_known,
       min(s9_power_on_hours) AS min_hours, quantile_cont(s9_power_on_hours, 0.5) AS median_hours,
       max(s9_power_on_hours) AS max_hours
FROM obs WHERE failure = 1 GROUP BY model ORDER BY model NULLS LAST
"""

POWER_ON_HOURS_HISTOGRAM = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS}
SELECT failure, CAST(floor(s9_power_on_hours / 5000) * 5000 AS DOUBLE) AS bucket_start, count(*) AS disks
FROM last_readings WHERE failure IN (0, 1) AND s9_power_on_hours IS NOT NULL
GROUP BY ALL ORDER BY 1, 2
"""

LAST_FLAG_COHORTS = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS}
SELECT failure, count(*) AS disks, count(s9_power_on_hours) AS hours_known
FROM last_readings GROUP BY failure ORDER BY failure NULLS LAST
"""

POWER_ON_HOURS_BY_MODEL = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS}
SELECT model, count(s9_power_on_hours) AS disks, {_APPROX_STATS}
FROM last_readings GROUP BY model ORDER BY model NULLS LAST
"""

POWER_ON_HOURS_BY_MODEL_EXACT = f"""
WITH obs AS ({OBSERVATIONS}), {_LAST_READINGS}
SELECT model, count(s9_power_on_hours) AS disks, {_EXACT_STATS}
FROM last_readings GROUP BY model ORDER BY model NULLS LAST
"""

NORMALIZE_OBSERVATIONS = OBSERVATIONS

_FIELD_CHECKS = r"""
checked AS (
  SELECT drop_file, line_no, 'date' AS field, date AS raw_value,
         NOT regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
         OR try_cast(date AS TIMESTAMP) IS NULL AS bad
  FROM drive_log_raw
  UNION ALL
  SELECT drop_file, line_no, 'serial_number', serial_number, false FROM drive_log_raw
  UNION ALL
  SELECT drop_file, line_no, 'model', model, false FROM drive_log_raw
  UNION ALL
  SELECT drop_file, line_no, 'failure', failure,
         NOT coalesce(regexp_full_match(trim(failure), '[+-]?[0-9]+') AND try_cast(trim(failure) AS INTEGER) IN (0, 1), false)
  FROM drive_log_raw
  UNION ALL
  SELECT drop_file, line_no, 'vault_id', vault_id,
         NOT coalesce(regexp_full_match(trim(vault_id), '[+-]?[0-9]+') AND try_cast(trim(vault_id) AS INTEGER) IS NOT NULL, false)
  FROM drive_log_raw
  UNION ALL
  SELECT drop_file, line_no, 's9_power_on_hours', s9_power_on_hours,
         NOT coalesce(regexp_full_match(trim(s9_power_on_hours), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(trim(s9_power_on_hours) AS DOUBLE))
                      AND try_cast(trim(s9_power_on_hours) AS DOUBLE) >= 0, false)
  FROM drive_log_raw
),
problems AS (
  SELECT drop_file, line_no, field, raw_value,
         CASE WHEN raw_value IS NULL OR regexp_full_match(raw_value, '\s*') THEN 'missing'
              WHEN bad THEN 'invalid' END AS problem
  FROM checked
)"""

VALIDATE_RAW_DROPS = f"""
WITH {_FIELD_CHECKS}
SELECT DISTINCT drop_file, line_no, field, raw_value, problem
FROM problems WHERE problem IS NOT NULL ORDER BY 1, 2, 3
"""

DROP_FILE_SUMMARY = f"""
WITH {_FIELD_CHECKS},
bad_lines AS (SELECT DISTINCT drop_file, line_no FROM problems WHERE problem IS NOT NULL),
typed AS ({TYPED_LANDING})
SELECT t.drop_file, count(*) AS delivered_rows, count(DISTINCT t.line_no) AS lines,
       count(*) - count(DISTINCT t.line_no) AS repeated_rows,
       (SELECT count(*) FROM bad_lines b WHERE b.drop_file = t.drop_file) AS bad_lines,
       min(CAST(t.date AS DATE)) AS first_day, max(CAST(t.date AS DATE)) AS last_day,
       min(t.arrived_at) AS arrived_at
FROM typed t GROUP BY t.drop_file ORDER BY 1
"""

LATE_ARRIVALS = f"""
WITH typed AS ({TYPED_LANDING})
SELECT DISTINCT drop_file, line_no, serial_number, CAST(date AS DATE) AS day, arrived_at,
       CAST(date_diff('day', CAST(date AS DATE), CAST(arrived_at AS DATE)) AS INTEGER) AS days_late
FROM typed
WHERE date IS NOT NULL AND date_diff('day', CAST(date AS DATE), CAST(arrived_at AS DATE)) > 1
ORDER BY 1, 2
"""

MERGE_DROPS_INTO_HISTORY = f"""
WITH obs AS ({OBSERVATIONS}),
typed AS ({TYPED_LANDING}),
winners AS (
  SELECT * FROM typed WHERE serial_number IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY serial_number, CAST(date AS DATE)
                             ORDER BY arrived_at DESC, drop_file DESC, line_no DESC) = 1
)
SELECT o.*, 'history' AS source FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.serial_number = o.serial_number AND CAST(w.date AS DATE) = CAST(o.date AS DATE))
UNION ALL
SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours, 'landing' FROM winners
"""

DEDUPE_OBSERVATIONS = "SELECT DISTINCT * FROM drive_days"

FAILURES_BY_VAULT_MODEL = f"""
WITH obs AS ({OBSERVATIONS})
SELECT vault_id, model, count(*) AS failure_count FROM obs WHERE failure = 1
GROUP BY ALL ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

MODEL_FAILURE_RATE = f"""
WITH obs AS ({OBSERVATIONS}),
pairs AS (
  SELECT model, serial_number, CAST(date AS DATE) AS day, bool_or(failure = 1) AS failed
  FROM obs WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT model, count(*) AS drive_days, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) / count(*) * 365.0 * 100.0 AS annualized_failure_rate
FROM pairs GROUP BY model ORDER BY model NULLS LAST
"""

VAULT_FAILURE_RATE = f"""
WITH obs AS ({OBSERVATIONS}),
pairs AS (
  SELECT vault_id, serial_number, CAST(date AS DATE) AS day, bool_or(failure = 1) AS failed
  FROM obs WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT vault_id, count(*) AS drive_days, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) / count(*) * 365.0 * 100.0 AS annualized_failure_rate
FROM pairs GROUP BY vault_id ORDER BY vault_id NULLS LAST
"""

DAILY_FAILURE_RATE = f"""
WITH obs AS ({OBSERVATIONS}),
pairs AS (
  SELECT CAST(date AS DATE) AS day, serial_number, bool_or(failure = 1) AS failed
  FROM obs WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT day, count(*) AS drive_days, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) / count(*) * 365.0 * 100.0 AS annualized_failure_rate
FROM pairs GROUP BY day ORDER BY day
"""

FAILURE_AGE_BY_MODEL = f"""
WITH obs AS ({OBSERVATIONS}),
firsts AS (
  SELECT * FROM obs WHERE failure = 1 AND serial_number IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY date, s9_power_on_hours DESC NULLS LAST) = 1
)
SELECT model, count(*) AS failed_disks, {_EXACT_STATS}
FROM firsts GROUP BY model ORDER BY model NULLS LAST
"""

DISK_FAILURE_SURVIVAL = f"""
WITH obs AS ({OBSERVATIONS}),
dated AS (SELECT * FROM obs WHERE serial_number IS NOT NULL AND date IS NOT NULL),
exits AS (
  SELECT model, s9_power_on_hours, CASE WHEN failure = 1 THEN 1 ELSE 0 END AS failed FROM dated
  QUALIFY row_number() OVER (
    PARTITION BY serial_number
    ORDER BY CASE WHEN failure = 1 THEN 0 ELSE 1 END,
             CASE WHEN failure = 1 THEN date END ASC NULLS LAST,
             CASE WHEN failure = 1 THEN s9_power_on_hours END DESC NULLS LAST,
             {_NEWEST_FIRST}) = 1
),
bands AS (
  SELECT model, CAST(floor(s9_power_on_hours / 5000) * 5000 AS DOUBLE) AS band_start_hours,
         sum(failed) AS failed, count(*) AS leaving
  FROM exits WHERE s9_power_on_hours IS NOT NULL GROUP BY ALL
),
risk AS (
  SELECT *, sum(leaving) OVER (PARTITION BY model ORDER BY band_start_hours DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
  FROM bands
),
steps AS (SELECT *, 1.0 - failed / at_risk AS factor FROM risk)
SELECT model, band_start_hours, CAST(at_risk AS BIGINT) AS at_risk, CAST(failed AS BIGINT) AS failed,
       CAST(leaving - failed AS BIGINT) AS censored,
       CASE WHEN sum(CASE WHEN factor <= 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(sum(CASE WHEN factor > 0 THEN ln(factor) ELSE 0.0 END) OVER w) END AS survival
FROM steps
WINDOW w AS (PARTITION BY model ORDER BY band_start_hours ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY model NULLS LAST, band_start_hours
"""

VAULT_MODEL_MIX = f"""
WITH obs AS ({OBSERVATIONS}),
in_vault AS (SELECT * FROM obs WHERE vault_id IS NOT NULL),
per_model AS (
  SELECT vault_id, model, count(DISTINCT serial_number) AS disks
  FROM in_vault WHERE model IS NOT NULL GROUP BY ALL
),
main AS (
  SELECT vault_id, model AS main_model, disks AS main_disks FROM per_model
  QUALIFY row_number() OVER (PARTITION BY vault_id ORDER BY disks DESC, model) = 1
),
vaults AS (
  SELECT vault_id, count(DISTINCT serial_number) AS disks, count(DISTINCT model) AS models
  FROM in_vault GROUP BY vault_id
)
SELECT v.vault_id, v.disks, v.models, m.main_model,
       CASE WHEN v.disks > 0 THEN CAST(m.main_disks AS DOUBLE) / v.disks END AS main_share
FROM vaults v LEFT JOIN main m USING (vault_id) ORDER BY 1
"""

TOP_MODELS_PER_VAULT = f"""
WITH obs AS ({OBSERVATIONS}),
counts AS (SELECT vault_id, model, count(*) AS failure_count FROM obs WHERE failure = 1 GROUP BY ALL)
SELECT vault_id, CAST(row_number() OVER (PARTITION BY vault_id ORDER BY failure_count DESC, model ASC NULLS LAST)
                      AS INTEGER) AS rank, model, failure_count
FROM counts
QUALIFY rank <= 3
ORDER BY vault_id NULLS LAST, rank
"""

DUPLICATE_DISK_DAYS = f"""
WITH obs AS ({OBSERVATIONS})
SELECT serial_number, CAST(date AS DATE) AS day, count(*) AS row_count,
       count(DISTINCT (date, serial_number, model, failure, vault_id, s9_power_on_hours)) AS distinct_readings,
       coalesce(list_sort(list(DISTINCT failure) FILTER (WHERE failure IS NOT NULL)), []::INTEGER[]) AS failure_flags
FROM obs WHERE serial_number IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY 1, 2
"""

OBSERVATION_GAPS = f"""
WITH obs AS ({OBSERVATIONS}),
days AS (SELECT DISTINCT serial_number, CAST(date AS DATE) AS day FROM obs
         WHERE serial_number IS NOT NULL AND date IS NOT NULL),
nxt AS (SELECT serial_number, day, lead(day) OVER (PARTITION BY serial_number ORDER BY day) AS next_day FROM days)
SELECT serial_number, day + 1 AS gap_start, next_day - 1 AS gap_end,
       CAST(date_diff('day', day, next_day) - 1 AS INTEGER) AS missing_days
FROM nxt WHERE date_diff('day', day, next_day) > 1 ORDER BY 1, 2
"""

RECOVERED_DISKS = f"""
WITH obs AS ({OBSERVATIONS}),
rows AS (SELECT serial_number, CAST(date AS DATE) AS day, failure FROM obs
         WHERE serial_number IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT serial_number, min(day) AS first_failure_day FROM rows WHERE failure = 1 GROUP BY 1)
SELECT r.serial_number, f.first_failure_day, max(r.day) AS last_day,
       count(*) FILTER (WHERE r.day > f.first_failure_day) AS readings_after
FROM rows r JOIN firsts f USING (serial_number)
GROUP BY 1, 2
HAVING bool_or(r.failure = 0 AND r.day > f.first_failure_day)
ORDER BY 1
"""

VAULT_MOVES = f"""
WITH obs AS ({OBSERVATIONS})
SELECT serial_number, list_sort(list(DISTINCT vault_id)) AS vault_ids, count(DISTINCT vault_id) AS vault_count
FROM obs WHERE serial_number IS NOT NULL AND vault_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT vault_id) >= 2 ORDER BY 1
"""

HOURS_REGRESSIONS = f"""
WITH obs AS ({OBSERVATIONS}),
per_day AS (
  SELECT serial_number, CAST(date AS DATE) AS day, max(s9_power_on_hours) AS hours
  FROM obs WHERE serial_number IS NOT NULL AND date IS NOT NULL AND s9_power_on_hours IS NOT NULL
  GROUP BY 1, 2
),
prev AS (
  SELECT *, lag(day) OVER w AS previous_day, lag(hours) OVER w AS previous_hours
  FROM per_day WINDOW w AS (PARTITION BY serial_number ORDER BY day)
)
SELECT serial_number, day, previous_day, hours, previous_hours FROM prev
WHERE hours < previous_hours ORDER BY 1, 2
"""

MODEL_NAME_VARIANTS = r"""
WITH spellings AS (
  SELECT model, lower(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS model_key, count(*) AS n
  FROM drive_days WHERE model IS NOT NULL GROUP BY model
)
SELECT model_key, list_sort(list(model)) AS variants, CAST(sum(n) AS BIGINT) AS readings
FROM spellings GROUP BY model_key HAVING count(*) >= 2 ORDER BY 1
"""

MODEL_VARIANT_FAILURES = f"""
WITH obs AS ({OBSERVATIONS})
SELECT lower(regexp_replace(model, '^\\s+|\\s+$', '', 'g')) AS model_key, count(DISTINCT model) AS spellings,
       count(*) AS readings, count(*) FILTER (WHERE failure = 1) AS failure_count
FROM obs WHERE model IS NOT NULL GROUP BY 1 ORDER BY failure_count DESC, model_key
"""

SUM_BY_MODEL = f"""
WITH obs AS ({OBSERVATIONS})
SELECT model, CAST(sum(failure) AS BIGINT) AS failures_count FROM obs GROUP BY model ORDER BY model NULLS LAST
"""

TOP_MODELS = f"""
WITH obs AS ({OBSERVATIONS})
SELECT model, CAST(sum(failure) AS BIGINT) AS failures_count FROM obs GROUP BY model
ORDER BY failures_count DESC NULLS LAST, model ASC NULLS LAST LIMIT 10
"""

TOP_FAILED_MODELS = f"""
WITH obs AS ({OBSERVATIONS})
SELECT model, count(*) AS failure_count FROM obs WHERE failure = 1 GROUP BY model
ORDER BY failure_count DESC, model ASC NULLS LAST LIMIT 10
"""

FAILURES_BY_VAULT = f"""
WITH obs AS ({OBSERVATIONS})
SELECT vault_id, count(*) AS failure_count FROM obs WHERE failure = 1 GROUP BY vault_id ORDER BY 1 NULLS LAST
"""

_VAULT_MODEL_LISTS = """
vault_failures AS (
  SELECT vault_id, count(*) AS failure_count,
         coalesce(list_sort(list(DISTINCT model) FILTER (WHERE model IS NOT NULL)), []::VARCHAR[]) AS models
  FROM obs WHERE failure = 1 GROUP BY vault_id
)"""

DISTINCT_MODELS_BY_VAULT = f"""
WITH obs AS ({OBSERVATIONS}), {_VAULT_MODEL_LISTS}
SELECT vault_id, models FROM vault_failures ORDER BY 1 NULLS LAST
"""

TOP_VAULTS = f"""
WITH obs AS ({OBSERVATIONS}), {_VAULT_MODEL_LISTS}
SELECT vault_id, failure_count AS total_failures, array_to_string(models, ',') AS unique_models
FROM vault_failures ORDER BY failure_count DESC, vault_id ASC NULLS LAST LIMIT 10
"""

TOP_VAULT_MODELS_LOOKUP = f"""
WITH obs AS ({OBSERVATIONS}), {_VAULT_MODEL_LISTS}
SELECT vault_id, failure_count, models
FROM vault_failures ORDER BY failure_count DESC, vault_id ASC NULLS LAST LIMIT 10
"""

RENDER_MODEL_LIST = f"""
SELECT vault_id, failure_count, array_to_string(models, ', ') AS models FROM ({TOP_VAULT_MODELS_LOOKUP})
"""

SORT_BY_DAY_TEXT = f"""
SELECT row_number() OVER (ORDER BY date, vault_id NULLS FIRST) AS position, date, vault_id, failure_count
FROM ({DAILY_VAULT_FAILURES})
"""

WRITE_CSV_NEW = DAILY_VAULT_FAILURES_ISO

WRITE_WIDE_COLUMN = f"""
WITH obs AS ({OBSERVATIONS}), {_DAY_VAULT_COUNTS}
SELECT strftime(day, '%Y-%m-%d') || '_' || CAST(vault_id AS VARCHAR) AS row_key,
       struct_pack(date := strftime(day, '%Y-%m-%d'), vault_id := vault_id, failure_count := failure_count) AS details
FROM counts WHERE failure_count IN (2, 3, 4) AND vault_id IS NOT NULL
"""

REFERENCE_SQL = {
    "write_csv_new": WRITE_CSV_NEW,
    "write_wide_column": WRITE_WIDE_COLUMN,
    "daily_vault_failures": DAILY_VAULT_FAILURES,
    "daily_vault_failures_iso": DAILY_VAULT_FAILURES_ISO,
    "daily_vault_failures_by_count": DAILY_VAULT_FAILURES_BY_COUNT,
    "count_by_day_vault": COUNT_BY_DAY_VAULT,
    "failure_count_histogram": FAILURE_COUNT_HISTOGRAM,
    "daily_fleet_census": DAILY_FLEET_CENSUS,
    "daily_top_vault": DAILY_TOP_VAULT,
    "weekly_vault_failures": WEEKLY_VAULT_FAILURES,
    "model_daily_failures": MODEL_DAILY_FAILURES,
    "vault_failure_runs": VAULT_FAILURE_RUNS,
    "disk_lifecycle": DISK_LIFECYCLE,
    "power_on_hours_summary": POWER_ON_HOURS_SUMMARY,
    "power_on_hours_summary_exact": POWER_ON_HOURS_SUMMARY_EXACT,
    "latest_observation": LATEST_OBSERVATION,
    "number_observations": NUMBER_OBSERVATIONS,
    "failed_disk_hours": FAILED_DISK_HOURS,
    "power_on_hours_histogram": POWER_ON_HOURS_HISTOGRAM,
    "last_flag_cohorts": LAST_FLAG_COHORTS,
    "power_on_hours_by_model": POWER_ON_HOURS_BY_MODEL,
    "power_on_hours_by_model_exact": POWER_ON_HOURS_BY_MODEL_EXACT,
    "normalize_observations": NORMALIZE_OBSERVATIONS,
    "dedupe_observations": DEDUPE_OBSERVATIONS,
    "failures_by_vault_model": FAILURES_BY_VAULT_MODEL,
    "model_failure_rate": MODEL_FAILURE_RATE,
    "vault_failure_rate": VAULT_FAILURE_RATE,
    "daily_failure_rate": DAILY_FAILURE_RATE,
    "failure_age_by_model": FAILURE_AGE_BY_MODEL,
    "model_variant_failures": MODEL_VARIANT_FAILURES,
    "vault_day_failure_clusters": VAULT_DAY_FAILURE_CLUSTERS,
    "disk_failure_survival": DISK_FAILURE_SURVIVAL,
    "vault_model_mix": VAULT_MODEL_MIX,
    "top_models_per_vault": TOP_MODELS_PER_VAULT,
    "duplicate_disk_days": DUPLICATE_DISK_DAYS,
    "observation_gaps": OBSERVATION_GAPS,
    "recovered_disks": RECOVERED_DISKS,
    "vault_moves": VAULT_MOVES,
    "hours_regressions": HOURS_REGRESSIONS,
    "model_name_variants": MODEL_NAME_VARIANTS,
    "top_models": TOP_MODELS,
    "top_failed_models": TOP_FAILED_MODELS,
    "sum_by_model": SUM_BY_MODEL,
    "top_vaults": TOP_VAULTS,
    "top_vault_models_lookup": TOP_VAULT_MODELS_LOOKUP,
    "render_model_list": RENDER_MODEL_LIST,
    "sort_by_day_text": SORT_BY_DAY_TEXT,
    "failures_by_vault": FAILURES_BY_VAULT,
    "distinct_models_by_vault": DISTINCT_MODELS_BY_VAULT,
}
