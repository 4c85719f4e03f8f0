"""Reference SQL (DuckDB dialect) stating what the core series queries return.

Each constant is a self-contained query over the landed tables registered as
views under their own names (``observations``, ``asset_records``, ...). The
SQL orders each series in one window, which is the plain statement of the
result; the Spark operators compute the same result in a form that splits
long series. Tests run both and compare.

DuckDB's JSON reader rejects the non-standard ``NaN`` and ``Infinity``
tokens, which only ever stand for a missing number here, so the SQL maps them
to ``null`` before parsing.
"""

from __future__ import annotations

# Stored observation log: valid rows, first submission (smallest obs_seq) per identity.
STORED_OBSERVATIONS = """
clean AS (
  SELECT *, regexp_replace(indicators, ':\\s*(NaN|-?Infinity)', ': null', 'g') AS ind
  FROM observations
),
valid AS (
  SELECT * FROM clean
  WHERE asset_id IS NOT NULL AND source_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND ind IS NOT NULL AND json_valid(ind) AND json_type(ind::JSON) = 'OBJECT'
),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, source_id, "timestamp" ORDER BY obs_seq) AS rn
    FROM valid) WHERE rn = 1
),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, source_id ORDER BY "timestamp") - 1 AS idx
  FROM stored
),
typed AS (
  SELECT *, json_type(ind::JSON, '$."close"') AS close_type FROM positioned
),
numeric AS (
  SELECT asset_id, source_id, "timestamp", idx,
         CASE WHEN close_type = 'BOOLEAN'
              THEN CASE WHEN json_extract_string(ind, '$."close"') = 'true' THEN 1.0 ELSE 0.0 END
              ELSE CAST(json_extract_string(ind, '$."close"') AS DOUBLE) END AS value
  FROM typed WHERE close_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
),
finite AS (SELECT * FROM numeric WHERE isfinite(value)),
series AS (SELECT DISTINCT asset_id, source_id FROM stored)
"""

SERIES_RISK_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """,
prev AS (
  SELECT *, lag(value) OVER (PARTITION BY asset_id, source_id ORDER BY idx) AS previous_value FROM finite
),
ret AS (
  SELECT *, CASE WHEN previous_value <> 0 THEN (value - previous_value) / previous_value END AS r FROM prev
),
agg AS (
  SELECT asset_id, source_id, count(value) AS n, count(r) AS rn, stddev_pop(r) AS vol,
         arg_max(r, idx) FILTER (WHERE r IS NOT NULL) AS lr
  FROM ret GROUP BY asset_id, source_id
),
out AS (
  SELECT s.asset_id, s.source_id, coalesce(n, 0) AS observations,
         CASE WHEN n >= 3 THEN coalesce(rn, 0) END AS return_observations,
         CASE WHEN n >= 3 THEN coalesce(vol, 0.0) END AS volatility,
         CASE WHEN n >= 3 THEN coalesce(lr, 0.0) END AS last_return
  FROM series s LEFT JOIN agg USING (asset_id, source_id)
)
SELECT asset_id, source_id, 'close' AS indicator, observations, return_observations, volatility, last_return,
  CASE WHEN observations < 3 THEN 'unknown'
       WHEN volatility >= 0.04 OR last_return <= -0.05 THEN 'high'
       WHEN volatility >= 0.02 OR last_return <= -0.025 THEN 'medium'
       ELSE 'low' END AS risk,
  CASE WHEN observations < 3 THEN 'At least three values are required.' END AS message
FROM out
"""
)

SERIES_FORECAST_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """,
fit AS (
  SELECT asset_id, source_id, count(*) AS n, regr_slope(value, idx) AS slope,
         regr_intercept(value, idx) AS intercept, max(idx) AS last_idx, arg_max(value, idx) AS last_value
  FROM finite GROUP BY asset_id, source_id
),
sse AS (
  SELECT f.asset_id, f.source_id, sum(power(v.value - (f.intercept + f.slope * v.idx), 2)) AS sse
  FROM finite v JOIN fit f USING (asset_id, source_id) GROUP BY f.asset_id, f.source_id
)
SELECT s.asset_id, s.source_id, 'close' AS indicator,
  CASE WHEN n >= 2 THEN n END AS training_rows,
  CASE WHEN n >= 2 THEN last_value END AS last_value,
  CASE WHEN n >= 2 THEN [slope] END AS model_coefficients,
  CASE WHEN n >= 2 THEN intercept END AS model_intercept,
  CASE WHEN n >= 2 THEN intercept + slope * (last_idx + 1) END AS forecast_next_value,
  CASE WHEN n >= 2 THEN sqrt(sse / n) END AS training_rmse,
  CASE WHEN coalesce(n, 0) < 2 THEN 'At least two values are required.' END AS message
FROM series s LEFT JOIN fit USING (asset_id, source_id) LEFT JOIN sse USING (asset_id, source_id)
"""
)

SERIES_SUMMARY_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """,
agg AS (
  SELECT asset_id, source_id, count(value) AS n, min(value) AS mn, max(value) AS mx, avg(value) AS av,
         arg_min(value, "timestamp") AS fv, arg_max(value, "timestamp") AS lv
  FROM finite GROUP BY asset_id, source_id
)
SELECT s.asset_id, s.source_id, 'close' AS indicator, coalesce(n, 0) AS count, mn AS min, mx AS max,
  av AS average, fv AS first, lv AS last,
  CASE WHEN coalesce(n, 0) = 0 THEN 'No numeric values found for the requested indicator.' END AS message
FROM series s LEFT JOIN agg USING (asset_id, source_id)
"""
)

SERIES_TREND_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """,
agg AS (
  SELECT asset_id, source_id, count(value) AS n,
         arg_min(value, "timestamp") AS fv, arg_max(value, "timestamp") AS lv
  FROM finite GROUP BY asset_id, source_id
),
t AS (
  SELECT s.asset_id, s.source_id, coalesce(n, 0) AS n, fv, lv,
         CASE WHEN fv = 0 THEN 0.0 ELSE (lv - fv) / fv * 100 END AS pct
  FROM series s LEFT JOIN agg USING (asset_id, source_id)
)
SELECT asset_id, source_id, 'close' AS indicator, n AS count,
  CASE WHEN n >= 2 THEN fv END AS first, CASE WHEN n >= 2 THEN lv END AS last,
  CASE WHEN n >= 2 THEN lv - fv END AS absolute_change, CASE WHEN n >= 2 THEN pct END AS percent_change,
  CASE WHEN n < 2 THEN 'unknown' WHEN pct > 1 THEN 'up' WHEN pct < -1 THEN 'down' ELSE 'flat' END AS direction,
  CASE WHEN n < 2 THEN 'At least two values are required.' END AS message
FROM t
"""
)

NUMERIC_SERIES_SQL = (
    "WITH " + STORED_OBSERVATIONS + """
SELECT asset_id, source_id, "timestamp", idx, value FROM finite
"""
)

SIMPLE_RETURNS_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """,
prev AS (
  SELECT *, lag(value) OVER (PARTITION BY asset_id, source_id ORDER BY idx) AS previous_value FROM finite
)
SELECT asset_id, source_id, "timestamp", idx, value, previous_value,
  CASE WHEN previous_value <> 0 THEN (value - previous_value) / previous_value END AS simple_return
FROM prev WHERE previous_value IS NOT NULL
"""
)

SERIES_POSITIONS_SQL = (
    "WITH " + STORED_OBSERVATIONS + """
SELECT asset_id, source_id, "timestamp", obs_seq, idx,
  count(*) OVER (PARTITION BY asset_id, source_id) AS series_rows
FROM positioned
"""
)

LOAD_OBSERVATIONS_SQL = (
    "WITH " + STORED_OBSERVATIONS + """
SELECT asset_id, source_id, "timestamp", obs_seq, batch_id, received_at AS ingested_at, indicators,
  coalesce(quality, '{}') AS quality, provenance
FROM stored
"""
)


# ------------------------------------------------------------------ catalogs

# Stored asset log: valid rows with defaults; smallest asset_seq per identity,
# except an identity made only of undated versions from one batch keeps the largest.
STORED_ASSETS = """
asub AS (
  SELECT *, CASE
    WHEN asset_id IS NULL THEN 'missing_asset_id'
    WHEN record_kind = 'version' THEN CASE
      WHEN symbol IS NULL THEN 'missing_symbol' WHEN name IS NULL THEN 'missing_name'
      WHEN asset_class IS NULL THEN 'missing_asset_class' WHEN region IS NULL THEN 'missing_region' END
    WHEN record_kind = 'availability_marker' THEN CASE WHEN valid_from IS NULL THEN 'missing_valid_from' END
    ELSE 'unknown_kind' END AS reject
  FROM asset_records
),
av AS (
  SELECT * EXCLUDE (valid_from), coalesce(valid_from, received_at) AS valid_from,
         (record_kind = 'version' AND valid_from IS NULL) AS undated
  FROM asub WHERE reject IS NULL
),
ag AS (
  SELECT asset_id, valid_from, record_kind, bool_and(undated) AND min(batch_id) = max(batch_id) AS last_wins
  FROM av GROUP BY asset_id, valid_from, record_kind
),
ar AS (
  SELECT av.*, row_number() OVER (PARTITION BY av.asset_id, av.valid_from, av.record_kind
           ORDER BY CASE WHEN ag.last_wins THEN -av.asset_seq ELSE av.asset_seq END) AS rn
  FROM av JOIN ag USING (asset_id, valid_from, record_kind)
),
stored_assets AS (
  SELECT asset_id, valid_from, record_kind, asset_seq, symbol, name, asset_class, region, currency, description,
         attributes, CASE WHEN record_kind = 'availability_marker' THEN 'inactive' ELSE 'active' END AS status,
         CASE WHEN record_kind = 'availability_marker' THEN coalesce(reason, 'not available anymore') END AS reason,
         received_at AS ingested_at,
         CASE WHEN record_kind = 'availability_marker' THEN 1 ELSE 0 END AS kind_rank
  FROM ar WHERE rn = 1
),
asset_state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY valid_from DESC, kind_rank DESC) AS rn
    FROM stored_assets) WHERE rn = 1
)
"""

STORED_SOURCES = """
sv AS (
  SELECT * EXCLUDE (valid_from), coalesce(valid_from, received_at) AS valid_from, valid_from IS NULL AS undated
  FROM provider_records
),
sg AS (
  SELECT source_id, valid_from, bool_and(undated) AND min(batch_id) = max(batch_id) AS last_wins
  FROM sv GROUP BY source_id, valid_from
),
sr AS (
  SELECT sv.*, row_number() OVER (PARTITION BY sv.source_id, sv.valid_from
           ORDER BY CASE WHEN sg.last_wins THEN -sv.provider_seq ELSE sv.provider_seq END) AS rn
  FROM sv JOIN sg USING (source_id, valid_from)
),
stored_sources AS (
  SELECT source_id, valid_from, provider_seq, name, coalesce(vendor_type, 'sample') AS vendor_type, api_url,
         license, attributes, 'active' AS status, 'version' AS record_kind, received_at AS ingested_at
  FROM sr WHERE rn = 1
)
"""

LOAD_ASSET_LOG_SQL = "WITH " + STORED_ASSETS + "SELECT * EXCLUDE (kind_rank) FROM stored_assets"

LOAD_PROVIDER_LOG_SQL = "WITH " + STORED_SOURCES + "SELECT * FROM stored_sources"

CATALOG_REJECTS_SQL = (
    "WITH " + STORED_ASSETS + "SELECT asset_seq, asset_id, record_kind, reject AS reason FROM asub WHERE reject IS NOT NULL"
)

ASSET_STATE_AS_OF_SQL = (
    "WITH "
    + STORED_ASSETS
    + """SELECT asset_id, status, valid_from, asset_seq, symbol, name, asset_class, region, currency,
  CASE WHEN record_kind = 'availability_marker' THEN reason END AS reason
FROM asset_state"""
)

ASSETS_AS_OF_SQL = (
    "WITH "
    + STORED_ASSETS
    + """SELECT asset_id, symbol, name, asset_class, region, currency, description, attributes, valid_from, asset_seq,
  row_number() OVER (ORDER BY valid_from DESC, asset_id) - 1 AS list_rank
FROM asset_state WHERE record_kind = 'version'"""
)

ASSETS_PAGE_SQL = (
    "WITH "
    + STORED_ASSETS
    + """, listed AS (
  SELECT asset_id, name, valid_from, asset_seq,
    row_number() OVER (ORDER BY valid_from DESC, asset_id) - 1 AS list_rank
  FROM asset_state WHERE record_kind = 'version')
SELECT list_rank, asset_id, name, valid_from, asset_seq FROM listed WHERE list_rank < 100"""
)

SOURCES_AS_OF_SQL = (
    "WITH "
    + STORED_SOURCES
    + """, chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY valid_from DESC) AS rn
                 FROM stored_sources) WHERE rn = 1)
SELECT source_id, name, vendor_type, api_url, license, attributes, valid_from, provider_seq,
  row_number() OVER (ORDER BY valid_from DESC, source_id) - 1 AS list_rank
FROM chosen"""
)

LOOKUP_ASSETS_SQL = (
    "WITH "
    + STORED_ASSETS
    + """, cand AS (
  SELECT p.probe_id, p.asset_id, p.as_of, a.record_kind, a.asset_seq, a.valid_from, a.symbol, a.name,
         a.asset_class, a.region, a.currency,
         row_number() OVER (PARTITION BY p.probe_id ORDER BY a.valid_from DESC NULLS LAST, a.kind_rank DESC) AS rn
  FROM lookups p LEFT JOIN stored_assets a
    ON a.asset_id = p.asset_id AND (p.as_of IS NULL OR a.valid_from <= p.as_of))
SELECT probe_id, asset_id, as_of, coalesce(record_kind = 'version', false) AS found,
  CASE WHEN record_kind = 'version' THEN asset_seq END AS asset_seq,
  CASE WHEN record_kind = 'version' THEN valid_from END AS valid_from,
  CASE WHEN record_kind = 'version' THEN symbol END AS symbol,
  CASE WHEN record_kind = 'version' THEN name END AS name,
  CASE WHEN record_kind = 'version' THEN asset_class END AS asset_class,
  CASE WHEN record_kind = 'version' THEN region END AS region,
  CASE WHEN record_kind = 'version' THEN currency END AS currency
FROM cand WHERE rn = 1"""
)

LOOKUP_SOURCES_SQL = (
    "WITH "
    + STORED_SOURCES
    + """, cand AS (
  SELECT p.probe_id, p.source_id, p.as_of, s.provider_seq, s.valid_from, s.name, s.vendor_type, s.api_url,
         row_number() OVER (PARTITION BY p.probe_id ORDER BY s.valid_from DESC NULLS LAST) AS rn
  FROM lookups p LEFT JOIN stored_sources s
    ON s.source_id = p.source_id AND (p.as_of IS NULL OR s.valid_from <= p.as_of))
SELECT probe_id, source_id, as_of, provider_seq IS NOT NULL AS found, provider_seq, valid_from, name, vendor_type,
  api_url
FROM cand WHERE rn = 1"""
)

ASSET_HISTORY_SQL = (
    "WITH "
    + STORED_ASSETS
    + """SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY valid_from, kind_rank) - 1 AS history_position,
  valid_from, record_kind, status, asset_seq, name, reason
FROM stored_assets"""
)

SOURCE_HISTORY_SQL = (
    "WITH "
    + STORED_SOURCES
    + """SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY valid_from) - 1 AS history_position,
  valid_from, provider_seq, name, vendor_type, api_url
FROM stored_sources"""
)

DEACTIVATE_ASSETS_SQL = (
    "WITH "
    + STORED_ASSETS
    + """SELECT m.asset_id, m.valid_from, m.asset_seq, m.reason,
  EXISTS (SELECT 1 FROM stored_assets v WHERE v.asset_id = m.asset_id AND v.record_kind = 'version') AS known_asset,
  (SELECT min(v.valid_from) FROM stored_assets v
   WHERE v.asset_id = m.asset_id AND v.record_kind = 'version' AND v.valid_from > m.valid_from) AS reactivated_at
FROM stored_assets m WHERE m.record_kind = 'availability_marker'"""
)

OBSERVATIONS_WITH_ASSET_VERSION_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + ", "
    + STORED_ASSETS
    + """, cand AS (
  SELECT o.asset_id, o.source_id, o."timestamp", o.obs_seq, a.record_kind, a.asset_seq, a.name, a.asset_class,
    row_number() OVER (PARTITION BY o.asset_id, o.source_id, o."timestamp"
                       ORDER BY a.valid_from DESC NULLS LAST, a.kind_rank DESC) AS rn
  FROM stored o LEFT JOIN stored_assets a ON a.asset_id = o.asset_id AND a.valid_from <= o."timestamp")
SELECT asset_id, source_id, "timestamp", obs_seq, coalesce(record_kind = 'version', false) AS asset_active,
  CASE WHEN record_kind = 'version' THEN asset_seq END AS asset_seq,
  CASE WHEN record_kind = 'version' THEN name END AS asset_name,
  CASE WHEN record_kind = 'version' THEN asset_class END AS asset_class
FROM cand WHERE rn = 1"""
)

LOOKUP_VALUES_AS_OF_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, cand AS (
  SELECT p.probe_id, p.asset_id, p.source_id, p.as_of, o."timestamp", o.obs_seq, o.indicators, o.ind,
    row_number() OVER (PARTITION BY p.probe_id ORDER BY o."timestamp" DESC NULLS LAST) AS rn
  FROM lookups p LEFT JOIN stored o
    ON o.asset_id = p.asset_id AND o.source_id = p.source_id AND (p.as_of IS NULL OR o."timestamp" <= p.as_of)),
typed_c AS (SELECT *, json_type(ind::JSON, '$."close"') AS ct FROM cand WHERE rn = 1)
SELECT probe_id, asset_id, source_id, as_of, obs_seq IS NOT NULL AS found, "timestamp", obs_seq, indicators,
  CASE WHEN ct = 'BOOLEAN' THEN CASE WHEN json_extract_string(ind, '$."close"') = 'true' THEN 1.0 ELSE 0.0 END
       WHEN ct IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(ind, '$."close"') AS DOUBLE))
       THEN CAST(json_extract_string(ind, '$."close"') AS DOUBLE) END AS close
FROM typed_c"""
)

LATEST_VALUES_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, last_row AS (
  SELECT *, count(*) OVER (PARTITION BY asset_id, source_id) AS stored_rows,
    row_number() OVER (PARTITION BY asset_id, source_id ORDER BY "timestamp" DESC) AS rn,
    json_type(ind::JSON, '$."close"') AS ct
  FROM stored)
SELECT asset_id, source_id, "timestamp", obs_seq, indicators,
  CASE WHEN ct = 'BOOLEAN' THEN CASE WHEN json_extract_string(ind, '$."close"') = 'true' THEN 1.0 ELSE 0.0 END
       WHEN ct IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(ind, '$."close"') AS DOUBLE))
       THEN CAST(json_extract_string(ind, '$."close"') AS DOUBLE) END AS close,
  stored_rows
FROM last_row WHERE rn = 1"""
)

SERIES_DETAILS_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, keyed AS (SELECT asset_id, source_id, "timestamp", unnest(json_keys(ind)) AS k FROM stored),
names AS (SELECT asset_id, source_id, list_sort(list_distinct(list(k))) AS fields FROM keyed GROUP BY ALL)
SELECT s.asset_id, s.source_id, count(*) AS count, min(s."timestamp") AS first_timestamp,
  max(s."timestamp") AS last_timestamp, coalesce(any_value(n.fields), []) AS indicator_fields
FROM stored s LEFT JOIN names n USING (asset_id, source_id)
GROUP BY s.asset_id, s.source_id"""
)

OBSERVATION_REJECTS_SQL = """
WITH clean AS (
  SELECT *, regexp_replace(indicators, ':\\s*(NaN|-?Infinity)', ': null', 'g') AS ind FROM observations)
SELECT obs_seq, batch_id, CASE
  WHEN asset_id IS NULL THEN 'missing_asset_id' WHEN source_id IS NULL THEN 'missing_source_id'
  WHEN "timestamp" IS NULL THEN 'missing_timestamp' ELSE 'bad_indicators' END AS reason
FROM clean
WHERE asset_id IS NULL OR source_id IS NULL OR "timestamp" IS NULL
   OR ind IS NULL OR NOT json_valid(ind) OR json_type(ind::JSON) <> 'OBJECT'
"""

IDENTITY_CONFLICTS_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """SELECT asset_id, source_id, "timestamp", count(*) AS submissions, count(DISTINCT indicators) AS distinct_contents,
  min(obs_seq) AS kept_obs_seq, max(obs_seq) AS last_obs_seq, count(DISTINCT indicators) > 1 AS conflicting
FROM valid GROUP BY asset_id, source_id, "timestamp" HAVING count(*) > 1"""
)

OBSERVATION_RECORD_IDS_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """SELECT v.obs_seq, s.obs_seq AS kept_obs_seq, v.obs_seq = s.obs_seq AS inserted,
  v.indicators = s.indicators AS same_content
FROM valid v JOIN stored s USING (asset_id, source_id, "timestamp")"""
)

LOAD_BATCH_REPORT_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, marked AS (
  SELECT o.batch_id, o.received_at, o.obs_seq, v.obs_seq IS NOT NULL AS is_valid,
    s.obs_seq = o.obs_seq AS is_first, v."timestamp"
  FROM observations o LEFT JOIN valid v ON v.obs_seq = o.obs_seq
  LEFT JOIN stored s ON s.asset_id = v.asset_id AND s.source_id = v.source_id AND s."timestamp" = v."timestamp")
SELECT batch_id, min(received_at) AS received_at, count(*) AS submitted, count(*) FILTER (WHERE NOT is_valid) AS rejected,
  count(*) FILTER (WHERE is_valid AND is_first) AS inserted,
  count(*) FILTER (WHERE is_valid AND NOT is_first) AS duplicates,
  min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM marked GROUP BY batch_id"""
)

PROVIDER_COVERAGE_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + ", "
    + STORED_SOURCES
    + """, names AS (SELECT source_id, arg_max(name, valid_from) AS provider_name FROM stored_sources GROUP BY ALL),
obs AS (SELECT source_id, count(DISTINCT asset_id) AS assets, count(*) AS observations,
               min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp FROM stored GROUP BY ALL)
SELECT coalesce(n.source_id, o.source_id) AS source_id, provider_name, coalesce(assets, 0) AS assets,
  coalesce(assets, 0) AS series, coalesce(observations, 0) AS observations, first_timestamp, last_timestamp
FROM names n FULL JOIN obs o ON n.source_id = o.source_id"""
)

ARRIVAL_LAG_REPORT_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, lagged AS (SELECT source_id, batch_id, epoch_us(received_at) - epoch_us("timestamp") AS lag FROM stored)
SELECT source_id, count(*) AS observations, count(*) FILTER (WHERE lag > 604800000000) AS late,
  count(*) FILTER (WHERE lag < 0) AS early, trunc(max(lag) / 1000000)::BIGINT AS max_lag_seconds,
  count(DISTINCT batch_id) FILTER (WHERE lag > 604800000000) AS late_batches
FROM lagged GROUP BY source_id"""
)

ORPHAN_SERIES_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + ", "
    + STORED_ASSETS
    + ", "
    + STORED_SOURCES
    + """, per_series AS (SELECT asset_id, source_id, count(*) AS observations FROM stored GROUP BY ALL),
flags AS (
  SELECT *, asset_id NOT IN (SELECT asset_id FROM stored_assets WHERE record_kind = 'version') AS missing_asset,
    source_id NOT IN (SELECT source_id FROM stored_sources) AS missing_source FROM per_series)
SELECT asset_id, source_id, missing_asset, missing_source, observations FROM flags
WHERE missing_asset OR missing_source"""
)

CATALOG_FROM_BARS_SQL = """
WITH req AS (
  SELECT file_id, fetched_at, lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS sym, asset_id AS given,
    coalesce(asset_class, 'stock') AS asset_class, coalesce(region, 'US') AS region,
    coalesce(currency, 'USD') AS currency
  FROM bar_files),
ids AS (SELECT *, coalesce(given, 'asset-' || replace(sym, '.', '-')) AS aid FROM req),
first_file AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY fetched_at, file_id) AS rn FROM ids)
  WHERE rn = 1)
SELECT aid AS asset_id, upper(sym) AS symbol, upper(sym) || ' market instrument' AS name, asset_class, region,
  currency, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS valid_from, sym AS provider_symbol, file_id
FROM first_file
"""

NORMALIZE_SYMBOLS_SQL = """
SELECT file_id, lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS normalized_symbol,
  upper(lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))) AS display_symbol,
  coalesce(asset_id, 'asset-' || replace(lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '.', '-')) AS asset_id
FROM bar_files
"""

ASSET_ACTIVITY_INTERVALS_SQL = (
    "WITH "
    + STORED_ASSETS
    + """, eff AS (
  SELECT asset_id, valid_from, arg_max(record_kind, kind_rank) AS kind FROM stored_assets GROUP BY asset_id, valid_from),
runs AS (
  SELECT *, sum(CASE WHEN kind = 'availability_marker' THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id ORDER BY valid_from ROWS UNBOUNDED PRECEDING) AS grp
  FROM eff),
grouped AS (
  SELECT asset_id, grp, min(valid_from) AS active_from, count(*) AS versions_in_interval
  FROM runs WHERE kind = 'version' GROUP BY asset_id, grp)
SELECT g.asset_id, g.active_from,
  (SELECT min(m.valid_from) FROM eff m
   WHERE m.asset_id = g.asset_id AND m.kind = 'availability_marker' AND m.valid_from > g.active_from) AS active_until,
  g.versions_in_interval
FROM grouped g"""
)


def _risk_rows(source: str, group: str) -> str:
    """CTEs computing risk metrics over the numeric values in ``source`` grouped by ``group``."""
    return f"""
r_prev AS (
  SELECT *, lag(value) OVER (PARTITION BY {group} ORDER BY "timestamp") AS previous_value FROM {source}
),
r_ret AS (
  SELECT *, CASE WHEN previous_value <> 0 THEN (value - previous_value) / previous_value END AS r FROM r_prev
),
r_agg AS (
  SELECT {group}, count(value) AS n, count(r) AS rn, stddev_pop(r) AS vol,
         arg_max(r, "timestamp") FILTER (WHERE r IS NOT NULL) AS lr
  FROM r_ret GROUP BY {group}
)"""


_RISK_LABEL = """CASE WHEN coalesce(n, 0) < 3 THEN 'unknown'
       WHEN coalesce(vol, 0) >= 0.04 OR coalesce(lr, 0) <= -0.05 THEN 'high'
       WHEN coalesce(vol, 0) >= 0.02 OR coalesce(lr, 0) <= -0.025 THEN 'medium'
       ELSE 'low' END"""

SERIES_RISK_AS_OF_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, cut AS (SELECT * FROM stored WHERE "timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
cut_typed AS (SELECT asset_id, source_id, "timestamp", json_type(ind::JSON, '$."close"') AS ct, ind FROM cut),
cut_num AS (
  SELECT asset_id, source_id, "timestamp",
    CASE WHEN ct = 'BOOLEAN' THEN CASE WHEN json_extract_string(ind, '$."close"') = 'true' THEN 1.0 ELSE 0.0 END
         ELSE CAST(json_extract_string(ind, '$."close"') AS DOUBLE) END AS value
  FROM cut_typed WHERE ct IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')),
cut_finite AS (SELECT * FROM cut_num WHERE isfinite(value)),"""
    + _risk_rows("cut_finite", "asset_id, source_id")
    + """
SELECT k.asset_id, k.source_id, coalesce(n, 0) AS observations,
  CASE WHEN n >= 3 THEN coalesce(rn, 0) END AS return_observations,
  CASE WHEN n >= 3 THEN coalesce(vol, 0.0) END AS volatility,
  CASE WHEN n >= 3 THEN coalesce(lr, 0.0) END AS last_return,
  """
    + _RISK_LABEL
    + """ AS risk,
  CASE WHEN coalesce(n, 0) < 3 THEN 'At least three values are required.' END AS message
FROM (SELECT DISTINCT asset_id, source_id FROM cut) k LEFT JOIN r_agg USING (asset_id, source_id)"""
)

MONTHLY_RISK_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, monthly AS (
  SELECT asset_id, source_id, "timestamp", value,
         CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month FROM finite),
months AS (SELECT DISTINCT asset_id, source_id, CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month
           FROM stored),"""
    + _risk_rows("monthly", "asset_id, source_id, month")
    + """
SELECT m.asset_id, m.source_id, m.month, coalesce(n, 0) AS observations,
  CASE WHEN n >= 3 THEN coalesce(vol, 0.0) END AS volatility,
  CASE WHEN n >= 3 THEN coalesce(lr, 0.0) END AS last_return,
  """
    + _RISK_LABEL
    + """ AS risk
FROM months m LEFT JOIN r_agg USING (asset_id, source_id, month)"""
)

TOP_RISKY_SERIES_SQL = (
    "WITH risk AS (" + SERIES_RISK_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, asset_id, source_id) AS INTEGER) AS rank,
  asset_id, source_id, volatility, last_return, risk
FROM risk WHERE risk <> 'unknown'
ORDER BY volatility DESC, asset_id, source_id LIMIT 20"""
)

ACTIVE_ASSET_RISK_SQL = (
    "WITH "
    + STORED_ASSETS
    + ", risk AS ("
    + SERIES_RISK_SQL
    + """)
SELECT r.asset_id, r.source_id, a.name, r.observations, r.volatility, r.last_return, r.risk
FROM risk r JOIN asset_state a ON a.asset_id = r.asset_id AND a.record_kind = 'version'"""
)

RISK_BY_ASSET_CLASS_SQL = (
    "WITH "
    + STORED_ASSETS
    + ", risk AS ("
    + SERIES_RISK_SQL
    + """),
newest AS (
  SELECT asset_id, arg_max(asset_class, valid_from) AS cls FROM stored_assets
  WHERE record_kind = 'version' GROUP BY asset_id),
classed AS (
  SELECT r.asset_id, r.risk, coalesce(lower(regexp_replace(n.cls, '^\\s+|\\s+$', '', 'g')), 'unknown') AS asset_class
  FROM risk r LEFT JOIN newest n USING (asset_id))
SELECT asset_class, risk, count(*) AS series, count(DISTINCT asset_id) AS assets FROM classed
GROUP BY asset_class, risk"""
)

CATALOG_CHANGES_BETWEEN_SQL = (
    "WITH "
    + STORED_ASSETS
    + """, at_t AS (
  SELECT 1 AS side, * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY valid_from DESC, kind_rank DESC) AS k
    FROM stored_assets WHERE valid_from <= TIMESTAMPTZ '2024-01-01 00:00:00+00') WHERE k = 1
  UNION ALL
  SELECT 2 AS side, * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY valid_from DESC, kind_rank DESC) AS k
    FROM stored_assets WHERE valid_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE k = 1),
b AS (SELECT asset_id, asset_seq, name FROM at_t WHERE side = 1 AND record_kind = 'version'),
a AS (SELECT asset_id, asset_seq, name FROM at_t WHERE side = 2 AND record_kind = 'version'),
both_sides AS (
  SELECT coalesce(b.asset_id, a.asset_id) AS asset_id, b.asset_seq AS asset_seq_before, a.asset_seq AS asset_seq_after,
         b.name AS name_before, a.name AS name_after
  FROM b FULL JOIN a ON a.asset_id = b.asset_id)
SELECT asset_id,
  CASE WHEN asset_seq_before IS NULL THEN 'added' WHEN asset_seq_after IS NULL THEN 'removed' ELSE 'changed' END AS change,
  asset_seq_before, asset_seq_after, name_before, name_after
FROM both_sides
WHERE asset_seq_before IS NULL OR asset_seq_after IS NULL OR asset_seq_before <> asset_seq_after"""
)

SERIES_RANGE_SQL = (
    "WITH " + STORED_OBSERVATIONS + """
SELECT asset_id, source_id, "timestamp", idx AS rank, obs_seq, indicators, coalesce(quality, '{}') AS quality, provenance
FROM positioned WHERE idx < 500"""
)

SOURCES_PAGE_SQL = (
    "WITH "
    + STORED_SOURCES
    + """, chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY valid_from DESC) AS rn
                 FROM stored_sources) WHERE rn = 1),
listed AS (SELECT *, row_number() OVER (ORDER BY valid_from DESC, source_id) - 1 AS list_rank FROM chosen)
SELECT list_rank, source_id, name, valid_from, provider_seq FROM listed WHERE list_rank < 100"""
)

INDICATOR_CATALOG_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, keyed AS (SELECT asset_id, source_id, "timestamp", ind, unnest(json_keys(ind)) AS k FROM stored),
typed_k AS (
  SELECT *, json_type(ind::JSON, '$."' || k || '"') AS kt,
         TRY_CAST(json_extract_string(ind, '$."' || k || '"') AS DOUBLE) AS kv FROM keyed)
SELECT source_id, k AS indicator, count(*) AS rows,
  count(*) FILTER (WHERE kt = 'BOOLEAN' OR (kt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(kv))) AS numeric_rows,
  count(DISTINCT asset_id) AS series, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM typed_k GROUP BY source_id, k"""
)

INDICATOR_SUMMARY_ALL_SQL = (
    "WITH "
    + STORED_OBSERVATIONS
    + """, keyed AS (SELECT asset_id, source_id, "timestamp", ind, unnest(json_keys(ind)) AS k FROM stored),
typed_k AS (
  SELECT *, json_type(ind::JSON, '$."' || k || '"') AS kt,
         TRY_CAST(json_extract_string(ind, '$."' || k || '"') AS DOUBLE) AS kv FROM keyed),
vals AS (
  SELECT asset_id, source_id, k AS indicator, "timestamp",
    CASE WHEN kt = 'BOOLEAN' THEN CASE WHEN json_extract_string(ind, '$."' || k || '"') = 'true' THEN 1.0 ELSE 0.0 END
         ELSE kv END AS value
  FROM typed_k WHERE kt = 'BOOLEAN' OR (kt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(kv)))
SELECT asset_id, source_id, indicator, count(*) AS count, min(value) AS min, max(value) AS max, avg(value) AS average,
  arg_min(value, "timestamp") AS first, arg_max(value, "timestamp") AS last
FROM vals GROUP BY asset_id, source_id, indicator"""
)

SERIES_SCORECARD_SQL = (
    "WITH s AS ("
    + SERIES_SUMMARY_SQL
    + "), t AS ("
    + SERIES_TREND_SQL
    + "), f AS ("
    + SERIES_FORECAST_SQL
    + "), r AS ("
    + SERIES_RISK_SQL
    + """)
SELECT s.asset_id, s.source_id, s.indicator, s.count, s.min, s.max, s.average,
  CASE WHEN s.count >= 1 THEN s.first END AS first, CASE WHEN s.count >= 1 THEN s.last END AS last,
  t.absolute_change, t.percent_change, t.direction, f.model_coefficients[1] AS slope, f.model_intercept AS intercept,
  f.forecast_next_value, f.training_rmse, r.volatility, r.last_return, r.risk
FROM s JOIN t USING (asset_id, source_id) JOIN f USING (asset_id, source_id) JOIN r USING (asset_id, source_id)"""
)
