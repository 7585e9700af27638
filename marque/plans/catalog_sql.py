"""The catalog and lead jobs restated as DuckDB SQL over the raw tables.

Each constant computes the same result as the Spark job of the same name,
over views named ``catalog_rows``, ``known_brands`` and so on. They are an
independent statement of the rules, used to check the Spark jobs on small
tables. DuckDB's regex engine is RE2, whose ``\\s`` is ASCII only, so
white space is spelled out as in :mod:`marque.functions.text`.
"""

from __future__ import annotations

_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_NOT_WS = "[^" + _WS[1:]
_TOKENS = (
    "'', 'NULL', 'null', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_ROWS = r"\(([0-9]+) rows affected\)"
_TIME = "Completion time:" + _WS + "*(" + _NOT_WS + "+)"


def _null_missing(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _group1(c: str, pattern: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{pattern}') THEN regexp_extract({c}, '{pattern}', 1) END"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND TRY_CAST({c} AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' "
        f"THEN TRY_CAST({c} AS DATE) END"
    )


ROWS_AFFECTED = _group1("Brand", _ROWS) + "::DOUBLE"
COMPLETION_TIME = _group1("Brand", _TIME)

# footers dropped, missing values nulled, swaps fixed, brands filled,
# packages split and date texts cleaned: one row per non-footer row
REPAIRED_CTES = f"""
nulled AS (
  SELECT row_id, export_file, {_null_missing('Brand')}, {_null_missing('Model')},
         {_null_missing('Derivative')}, {_null_missing('Introduced')}, {_null_missing('Discontinued')}
  FROM catalog_rows
  WHERE ({ROWS_AFFECTED}) IS NULL AND ({COMPLETION_TIME}) IS NULL
),
flagged AS (
  SELECT *, coalesce(Model IN (SELECT brand FROM known_brands), false) AS m,
            coalesce(Derivative IN (SELECT brand FROM known_brands), false) AS d
  FROM nulled
),
fixed AS (
  SELECT row_id, export_file,
         CASE WHEN d THEN Derivative WHEN m THEN Model ELSE Brand END AS Brand,
         CASE WHEN m THEN Brand ELSE Model END AS Model,
         CASE WHEN d AND m THEN Model WHEN d THEN Brand ELSE Derivative END AS Derivative,
         Introduced, Discontinued, m, d
  FROM flagged
),
filled AS (
  SELECT row_id, export_file, Brand AS brand_before,
         coalesce(Brand,
                  last_value(Brand IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(Brand IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS Brand,
         last_value(Brand IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fwd,
         Model, Derivative, CASE WHEN contains(Derivative, '[') AND NOT contains(Derivative, ']')
                     THEN Derivative || ']' ELSE Derivative END AS closed,
         Introduced, Discontinued
  FROM fixed
),
repaired AS (
  SELECT row_id, export_file, Brand, Model,
         regexp_replace(closed, '{_WS}*\\[.*?\\]', '', 'g') AS Derivative,
         CASE WHEN regexp_matches(Introduced, '20[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN regexp_extract(Introduced, '20[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}', 0) END AS Introduced,
         (regexp_extract_all(Discontinued, '{_NOT_WS}+'))[
            CASE WHEN starts_with((regexp_extract_all(Discontinued, '{_NOT_WS}+'))[1], '0') THEN 2 ELSE 1 END
         ] AS Discontinued,
         {_group1('closed', r'\[(.*?)\]')} AS Package
  FROM filled
)"""

CLEAN_CTES = REPAIRED_CTES + f""",
deduped AS (
  SELECT min(row_id) AS row_id, Brand, Model, Derivative, Introduced, Discontinued, Package
  FROM repaired GROUP BY Brand, Model, Derivative, Introduced, Discontinued, Package
),
cleaned AS (
  SELECT row_id, Brand, Model, Derivative, {_date('Introduced')} AS Introduced,
         {_date('Discontinued')} AS Discontinued, Package
  FROM deduped
)"""

CLEAN_CATALOG = f"WITH {CLEAN_CTES} SELECT * FROM cleaned"

DROP_FOOTER_ROWS = f"""
SELECT * FROM catalog_rows
WHERE ({ROWS_AFFECTED}) IS NULL AND ({COMPLETION_TIME}) IS NULL"""

FOOTER_MARKERS = f"""
SELECT * FROM (
  SELECT row_id, export_file, {ROWS_AFFECTED} AS rows_affected, {COMPLETION_TIME} AS completion_time
  FROM catalog_rows)
WHERE rows_affected IS NOT NULL OR completion_time IS NOT NULL"""

FOOTER_ROWS_TOTAL = f"SELECT coalesce(sum({ROWS_AFFECTED}), 0.0) AS total FROM catalog_rows"

FOOTER_COMPLETION_TIMES = f"""
SELECT completion_time, min(row_id) AS first_row_id
FROM (SELECT row_id, {COMPLETION_TIME} AS completion_time FROM catalog_rows)
WHERE completion_time IS NOT NULL GROUP BY completion_time"""

FOOTER_COUNT_CHECK = f"""
SELECT export_file, CAST(sum(ra) AS BIGINT) AS stated_rows,
       count(*) FILTER (WHERE ra IS NULL AND ct IS NULL) AS data_rows,
       CAST(sum(ra) AS BIGINT) = count(*) FILTER (WHERE ra IS NULL AND ct IS NULL) AS matches
FROM (SELECT export_file, {ROWS_AFFECTED} AS ra, {COMPLETION_TIME} AS ct FROM catalog_rows)
GROUP BY export_file"""

FIX_SWAPPED_FIELDS = f"WITH {REPAIRED_CTES} SELECT row_id, Brand, Model, Derivative FROM fixed"

FILL_BRAND = f"WITH {REPAIRED_CTES} SELECT row_id, Brand, Model, Derivative FROM filled"

SPLIT_PACKAGES = f"WITH {REPAIRED_CTES} SELECT row_id, Derivative, Package FROM repaired"

CLEAN_INTRODUCED = f"WITH {REPAIRED_CTES} SELECT row_id, Introduced FROM repaired"

CLEAN_DISCONTINUED = f"WITH {REPAIRED_CTES} SELECT row_id, Discontinued FROM repaired"

PARSE_DATES = f"""WITH {REPAIRED_CTES}
SELECT row_id, {_date('Introduced')} AS Introduced, {_date('Discontinued')} AS Discontinued FROM repaired"""

DROP_DUPLICATE_ROWS = f"WITH {CLEAN_CTES} SELECT * FROM deduped"

DUPLICATE_ROW_COUNT = f"""WITH {REPAIRED_CTES}
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM repaired
      GROUP BY Brand, Model, Derivative, Introduced, Discontinued, Package)"""

MISSING_VALUE_CHECK = f"""WITH {CLEAN_CTES}, counts AS (
  SELECT count(*) FILTER (WHERE Brand IS NULL) AS Brand, count(*) FILTER (WHERE Model IS NULL) AS Model,
         count(*) FILTER (WHERE Derivative IS NULL) AS Derivative,
         count(*) FILTER (WHERE Introduced IS NULL) AS Introduced,
         count(*) FILTER (WHERE Discontinued IS NULL) AS Discontinued,
         count(*) FILTER (WHERE Package IS NULL) AS Package
  FROM deduped)
SELECT column_name, missing, max(missing) OVER () > 0 AS any_missing FROM (
  UNPIVOT counts ON Brand, Model, Derivative, Introduced, Discontinued, Package
  INTO NAME column_name VALUE missing)"""

SWAP_AUDIT = f"""WITH {REPAIRED_CTES}, kinds AS (
  SELECT CASE WHEN m AND d THEN 'both' WHEN m THEN 'model' WHEN d THEN 'derivative' ELSE 'none' END AS kind
  FROM fixed)
SELECT k.kind, count(kinds.kind) AS rows
FROM (VALUES ('both'), ('model'), ('derivative'), ('none')) k(kind)
LEFT JOIN kinds ON kinds.kind = k.kind GROUP BY k.kind"""

BRAND_FILL_AUDIT = f"""WITH {REPAIRED_CTES}
SELECT row_id, export_file, Brand AS filled_brand,
       CASE WHEN fwd IS NOT NULL THEN 'forward' WHEN Brand IS NOT NULL THEN 'backward' ELSE 'none' END AS direction
FROM filled WHERE brand_before IS NULL"""

DATE_PARSE_QUARANTINE = f"""WITH {REPAIRED_CTES}, raw AS (
  SELECT n.row_id, n.export_file, n.Introduced AS ri, n.Discontinued AS rd, r.Introduced AS ci, r.Discontinued AS cd
  FROM nulled n JOIN repaired r USING (row_id))
SELECT row_id, export_file, 'Introduced' AS column_name, ri AS raw_value FROM raw
WHERE ri IS NOT NULL AND ({_date('ci')}) IS NULL
UNION ALL
SELECT row_id, export_file, 'Discontinued', rd FROM raw
WHERE rd IS NOT NULL AND ({_date('cd')}) IS NULL"""

# ---- normalized tables ----------------------------------------------------

MODEL_CTES = CLEAN_CTES + """,
cars AS (
  SELECT row_id, nullif(Brand, '') AS Brand, nullif(Model, '') AS Model, nullif(Derivative, '') AS Derivative,
         Introduced, Discontinued FROM cleaned
),
brands AS (
  SELECT row_number() OVER (ORDER BY f) AS BrandID, Brand, f
  FROM (SELECT Brand, min(row_id) AS f FROM cars GROUP BY Brand)
),
model_pairs AS (SELECT Brand, Model, min(row_id) AS f FROM cars GROUP BY Brand, Model),
models AS (
  SELECT row_number() OVER (ORDER BY p.f) AS ModelID, p.Model, b.BrandID, p.Brand, p.f
  FROM model_pairs p LEFT JOIN brands b ON p.Brand IS NOT DISTINCT FROM b.Brand
),
deriv_pairs AS (SELECT Model, Derivative, min(row_id) AS f FROM cars GROUP BY Model, Derivative),
derivatives AS (
  SELECT row_number() OVER (ORDER BY p.f, m.ModelID) AS DerivativeID, p.Derivative, m.ModelID, p.f
  FROM deriv_pairs p LEFT JOIN models m ON p.Model IS NOT DISTINCT FROM m.Model
),
triples AS (SELECT Derivative, Introduced, Discontinued, min(row_id) AS f FROM cars GROUP BY ALL),
vehicle_info AS (
  SELECT d.DerivativeID, t.Introduced, t.Discontinued, t.f
  FROM triples t LEFT JOIN derivatives d ON t.Derivative IS NOT DISTINCT FROM d.Derivative
),
path_triples AS (SELECT Brand, Model, Derivative, min(row_id) AS f FROM cars GROUP BY ALL),
path_derivatives AS (
  SELECT row_number() OVER (ORDER BY t.f) AS DerivativeID, t.Derivative, m.ModelID, t.Brand, t.Model
  FROM path_triples t LEFT JOIN models m
    ON t.Brand IS NOT DISTINCT FROM m.Brand AND t.Model IS NOT DISTINCT FROM m.Model
),
path_rows AS (SELECT Brand, Model, Derivative, Introduced, Discontinued FROM cars GROUP BY ALL),
path_vehicle_info AS (
  SELECT d.DerivativeID, r.Introduced, r.Discontinued
  FROM path_rows r LEFT JOIN path_derivatives d
    ON r.Brand IS NOT DISTINCT FROM d.Brand AND r.Model IS NOT DISTINCT FROM d.Model
   AND r.Derivative IS NOT DISTINCT FROM d.Derivative
)"""

DIM_BRANDS = f"WITH {MODEL_CTES} SELECT BrandID, Brand FROM brands"
DIM_MODELS = f"WITH {MODEL_CTES} SELECT ModelID, Model, BrandID FROM models"
DIM_DERIVATIVES = f"WITH {MODEL_CTES} SELECT DerivativeID, Derivative, ModelID FROM derivatives"
VEHICLE_INFO = f"WITH {MODEL_CTES} SELECT DerivativeID, Introduced, Discontinued FROM vehicle_info"


def _tagged(derivatives: str, info: str) -> str:
    return f"""WITH {MODEL_CTES}
SELECT 'brands' AS "table", BrandID AS id, Brand AS name, NULL::BIGINT AS parent_id,
       NULL::DATE AS introduced, NULL::DATE AS discontinued FROM brands
UNION ALL SELECT 'models', ModelID, Model, BrandID, NULL, NULL FROM models
UNION ALL SELECT 'derivatives', DerivativeID, Derivative, ModelID, NULL, NULL FROM {derivatives}
UNION ALL SELECT 'vehicle_info', NULL, NULL, DerivativeID, Introduced, Discontinued FROM {info}"""


NORMALIZE_CATALOG = _tagged("derivatives", "vehicle_info")
NORMALIZE_CATALOG_BY_PATH = _tagged("path_derivatives", "path_vehicle_info")

CATALOG_INTRODUCED_AFTER = f"""WITH {CLEAN_CTES}
SELECT Brand, Model, Derivative, Introduced FROM (
  SELECT DISTINCT Brand, Model, Derivative, strftime(Introduced, '%Y-%m-%d') AS Introduced,
         strftime(Discontinued, '%Y-%m-%d') AS Discontinued
  FROM cleaned WHERE strftime(Introduced, '%Y-%m-%d') > '2020-01-01')"""

# ---- catalog reports ------------------------------------------------------

MODELS_PER_BRAND = f"""WITH {CLEAN_CTES}
SELECT Brand, count(*) AS rows, count(DISTINCT Model) AS models,
       count(DISTINCT CASE WHEN Derivative IS NOT NULL THEN struct_pack(m := Model, d := Derivative) END) AS derivatives
FROM cleaned GROUP BY Brand"""

INTRODUCTIONS_BY_YEAR = f"""WITH {CLEAN_CTES}
SELECT Brand, CAST(year(Introduced) AS INTEGER) AS year, count(*) AS rows,
       count(DISTINCT struct_pack(m := Model, d := Derivative)) AS derivatives
FROM cleaned WHERE Introduced IS NOT NULL GROUP BY Brand, year(Introduced)"""

DERIVATIVE_LIFESPAN = f"""WITH {CLEAN_CTES}
SELECT Brand, Model, Derivative, min(Introduced) AS first_introduced, max(Discontinued) AS last_discontinued,
       CAST(max(Discontinued) - min(Introduced) AS INTEGER) AS lifespan_days
FROM cleaned GROUP BY Brand, Model, Derivative"""

ACTIVE_DERIVATIVES_ON_DATE = f"""WITH {CLEAN_CTES}
SELECT DISTINCT Brand, Model, Derivative FROM cleaned
WHERE Introduced <= DATE '2024-06-30' AND (Discontinued IS NULL OR Discontinued > DATE '2024-06-30')"""

SHARED_DERIVATIVE_NAMES = f"""WITH {CLEAN_CTES}
SELECT Derivative, count(DISTINCT struct_pack(b := Brand, m := Model)) AS paths, count(DISTINCT Brand) AS brands
FROM cleaned WHERE Derivative IS NOT NULL GROUP BY Derivative
HAVING count(DISTINCT struct_pack(b := Brand, m := Model)) >= 2"""

PACKAGE_COUNTS = f"""WITH {CLEAN_CTES}
SELECT Brand, Package, count(*) AS rows FROM cleaned WHERE Package IS NOT NULL GROUP BY Brand, Package"""

CATALOG_SNAPSHOT_DIFF = f"""WITH {CLEAN_CTES},
tagged AS (
  SELECT Brand, Model, Derivative, Introduced, Discontinued, Package, true AS n, false AS o FROM cleaned
  UNION ALL
  SELECT Brand, Model, Derivative, Introduced, Discontinued, Package, false, true FROM catalog_snapshot
),
per_value AS (
  SELECT Brand, Model, Derivative, bool_or(n) AS n, bool_or(o) AS o FROM tagged
  GROUP BY Brand, Model, Derivative, Introduced, Discontinued, Package
)
SELECT * FROM (
  SELECT Brand, Model, Derivative,
         CASE WHEN NOT bool_or(o) THEN 'added' WHEN NOT bool_or(n) THEN 'removed'
              WHEN NOT bool_and(n AND o) THEN 'changed' END AS change
  FROM per_value GROUP BY Brand, Model, Derivative)
WHERE change IS NOT NULL"""

MERGE_CATALOG_SNAPSHOT = f"""WITH {CLEAN_CTES},
latest AS (
  SELECT Brand, Model, Derivative, arg_max(struct_pack(i := Introduced, d := Discontinued, p := Package), row_id) AS r
  FROM cleaned GROUP BY Brand, Model, Derivative
)
SELECT Brand, Model, Derivative, r.i AS Introduced, r.d AS Discontinued, r.p AS Package, 'catalog' AS origin FROM latest
UNION ALL
SELECT s.Brand, s.Model, s.Derivative, s.Introduced, s.Discontinued, s.Package, 'snapshot' FROM catalog_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.Brand IS NOT DISTINCT FROM s.Brand
                  AND l.Model IS NOT DISTINCT FROM s.Model AND l.Derivative IS NOT DISTINCT FROM s.Derivative)"""

# ---- lead collection ------------------------------------------------------

_FLAT_LEADS = """flat AS (
  SELECT Brand, id, m.Model AS Model, d.Derivative AS Derivative,
         d.VehicleInfo.Introduced AS Introduced, d.VehicleInfo.Discontinued AS Discontinued
  FROM (SELECT Brand, id, unnest(Models) AS m FROM leads) t1,
       LATERAL (SELECT unnest(t1.m.Derivatives) AS d) t2
)"""

LEAD_COUNT_BY_BRAND = "SELECT Brand, count(*) AS LeadCount FROM leads GROUP BY Brand"

LEAD_BRAND_SHARE = """SELECT Brand, count(*) AS LeadCount, count(*) / sum(count(*)) OVER () AS share
FROM leads GROUP BY Brand"""

INTRODUCED_AFTER = f"""WITH {_FLAT_LEADS}
SELECT Brand, Model, Derivative, Introduced FROM flat WHERE Introduced > '2020-01-01'"""

LEADS_BY_BRAND_LIST = """SELECT Brand, id, doc FROM leads
WHERE Brand IN (SELECT brand FROM known_brands WHERE luxury)"""

LEADS_CATALOG_MATCH = f"""WITH {CLEAN_CTES}, {_FLAT_LEADS},
counts AS (SELECT Brand, Model, Derivative, count(*) AS lead_rows FROM flat GROUP BY Brand, Model, Derivative),
known AS (SELECT DISTINCT Brand, Model, Derivative FROM cleaned)
SELECT c.Brand, c.Model, c.Derivative, c.lead_rows,
       EXISTS (SELECT 1 FROM known k WHERE k.Brand = c.Brand AND k.Model = c.Model AND k.Derivative = c.Derivative)
         AS in_catalog
FROM counts c"""

# ---- more catalog jobs ----------------------------------------------------

IMPUTE_BRAND_MODEL = f"""WITH {REPAIRED_CTES},
split AS (
  SELECT row_id, Brand, Model,
         regexp_replace(CASE WHEN contains(Derivative, '[') AND NOT contains(Derivative, ']')
                             THEN Derivative || ']' ELSE Derivative END, '{_WS}*\\[.*?\\]', '', 'g') AS Derivative
  FROM fixed
),
donors AS (
  SELECT Derivative, arg_min(struct_pack(b := Brand, m := Model), row_id) AS donor
  FROM split WHERE Brand IS NOT NULL AND Model IS NOT NULL AND Derivative IS NOT NULL GROUP BY Derivative
)
SELECT s.row_id,
       CASE WHEN s.Brand IS NULL AND s.Model IS NULL THEN d.donor.b ELSE s.Brand END AS Brand,
       CASE WHEN s.Brand IS NULL AND s.Model IS NULL THEN d.donor.m ELSE s.Model END AS Model,
       s.Derivative
FROM split s LEFT JOIN donors d ON s.Derivative = d.Derivative"""

CATALOG_QUALITY_REPORT = f"""WITH {CLEAN_CTES},
per_file AS (
  SELECT export_file, count(*) AS total_rows,
         count(*) FILTER (WHERE ({ROWS_AFFECTED}) IS NOT NULL OR ({COMPLETION_TIME}) IS NOT NULL) AS footer_rows
  FROM catalog_rows GROUP BY export_file
),
body AS (
  SELECT f.export_file, f.Brand IS NULL AS missing_brand, f.m OR f.d AS swapped,
         f.Introduced IS NOT NULL AND ({_date('r.Introduced')}) IS NULL AS bad_introduced,
         f.Discontinued IS NOT NULL AND ({_date('r.Discontinued')}) IS NULL AS bad_discontinued
  FROM fixed f JOIN repaired r USING (row_id)
),
per_body AS (
  SELECT export_file, count(*) FILTER (WHERE missing_brand) AS missing_brand,
         count(*) FILTER (WHERE swapped) AS swapped_rows,
         count(*) FILTER (WHERE bad_introduced) AS bad_introduced,
         count(*) FILTER (WHERE bad_discontinued) AS bad_discontinued
  FROM body GROUP BY export_file
),
removed AS (
  SELECT export_file, count(*) AS duplicate_rows FROM repaired
  WHERE row_id NOT IN (SELECT row_id FROM deduped) GROUP BY export_file
)
SELECT p.export_file, p.total_rows, p.footer_rows, coalesce(b.missing_brand, 0), coalesce(b.swapped_rows, 0),
       coalesce(b.bad_introduced, 0), coalesce(b.bad_discontinued, 0), coalesce(r.duplicate_rows, 0)
FROM per_file p LEFT JOIN per_body b USING (export_file) LEFT JOIN removed r USING (export_file)"""

CLEAN_CATALOG_INCREMENTAL = CLEAN_CATALOG

NAME_JOIN_FANOUT = f"""WITH {MODEL_CTES},
names AS (SELECT DISTINCT Derivative FROM cars),
name_rows AS (
  SELECT d.Derivative, count(*) AS n FROM vehicle_info v JOIN derivatives d USING (DerivativeID)
  GROUP BY d.Derivative
),
path_counts AS (SELECT Derivative, count(*) AS n FROM path_rows GROUP BY Derivative)
SELECT names.Derivative, coalesce(nr.n, 0) AS name_rows, coalesce(pc.n, 0) AS path_rows
FROM names
LEFT JOIN name_rows nr ON names.Derivative IS NOT DISTINCT FROM nr.Derivative
LEFT JOIN path_counts pc ON names.Derivative IS NOT DISTINCT FROM pc.Derivative"""

PREVIEW_TABLES = f"""WITH {MODEL_CTES}
(SELECT 'brands' AS "table", BrandID AS id, Brand AS name, NULL::BIGINT AS parent_id,
        NULL::DATE AS introduced, NULL::DATE AS discontinued FROM brands ORDER BY BrandID LIMIT 5)
UNION ALL (SELECT 'models', ModelID, Model, BrandID, NULL, NULL FROM models ORDER BY ModelID LIMIT 5)
UNION ALL (SELECT 'derivatives', DerivativeID, Derivative, ModelID, NULL, NULL FROM derivatives
           ORDER BY DerivativeID LIMIT 5)
UNION ALL (SELECT 'vehicle_info', NULL, NULL, DerivativeID, Introduced, Discontinued FROM vehicle_info
           ORDER BY f, DerivativeID LIMIT 5)"""

# ---- more lead jobs -------------------------------------------------------

_BUSIEST_BRAND = "(SELECT Brand FROM leads GROUP BY Brand ORDER BY count(*) DESC, Brand LIMIT 1)"

LEADS_BY_BRAND = f"SELECT Brand, id, doc FROM leads WHERE Brand = {_BUSIEST_BRAND}"

DERIVATIVES_BY_MODEL = f"""WITH {_FLAT_LEADS},
busiest AS (SELECT Model FROM flat WHERE Model IS NOT NULL GROUP BY Model ORDER BY count(*) DESC, Model LIMIT 1)
SELECT Brand, Model, Derivative FROM flat WHERE Model = (SELECT Model FROM busiest)"""

FLATTEN_DOCUMENTS = """WITH models AS (
  SELECT Brand, id, unnest(Models) AS m, generate_subscripts(Models, 1) - 1 AS model_pos FROM leads
)
SELECT Brand, id, CAST(model_pos AS INTEGER) AS model_pos, CAST(derivative_pos AS INTEGER) AS derivative_pos,
       m.Model AS Model, d.Derivative AS Derivative,
       d.VehicleInfo.Introduced AS Introduced, d.VehicleInfo.Discontinued AS Discontinued
FROM (SELECT Brand, id, model_pos, m, unnest(m.Derivatives) AS d,
             generate_subscripts(m.Derivatives, 1) - 1 AS derivative_pos FROM models)"""

CURRENTLY_AVAILABLE = f"""WITH typed AS ({FLATTEN_DOCUMENTS}),
entries AS (
  SELECT t.Brand, t.Model, t.Derivative,
         json_extract(l.doc, '$.Models[' || t.model_pos || '].Derivatives[' || t.derivative_pos
                              || '].VehicleInfo.Discontinued') AS disc
  FROM typed t JOIN leads l ON l.Brand = t.Brand AND l.id = t.id
)
SELECT Brand, Model, Derivative FROM entries WHERE json_type(disc) = 'NULL'"""

# ---- request feed ---------------------------------------------------------

REQUESTS_PER_WINDOW = """
SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(received_at) / 300) * 300 + 300) AS window_end,
       source, count(*) AS requests, count(DISTINCT request_id) AS distinct_requests
FROM lead_requests GROUP BY ALL"""

REQUEST_DEDUP_STREAM = """
SELECT request_id, received_at, source, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, source, body NULLS FIRST) AS k
  FROM lead_requests)
WHERE k = 1"""

SOURCE_SESSIONS = """WITH marked AS (
  SELECT source, received_at,
         CASE WHEN lag(received_at) OVER w IS NULL
                OR received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM lead_requests WINDOW w AS (PARTITION BY source ORDER BY received_at)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY received_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT source, min(received_at) AS session_start, max(received_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS requests
FROM numbered GROUP BY source, session"""

LEAD_REPORT = f"""
SELECT 'by_brand' AS query, Brand, id, NULL::VARCHAR AS Model, NULL::VARCHAR AS Derivative,
       NULL::VARCHAR AS Introduced, NULL::BIGINT AS LeadCount FROM ({LEADS_BY_BRAND})
UNION ALL SELECT 'introduced_after', Brand, NULL, Model, Derivative, Introduced, NULL FROM ({INTRODUCED_AFTER})
UNION ALL SELECT 'available', Brand, NULL, Model, Derivative, NULL, NULL FROM ({CURRENTLY_AVAILABLE})
UNION ALL SELECT 'by_model', Brand, NULL, Model, Derivative, NULL, NULL FROM ({DERIVATIVES_BY_MODEL})
UNION ALL SELECT 'count_by_brand', Brand, NULL, NULL, NULL, NULL, LeadCount FROM ({LEAD_COUNT_BY_BRAND})
UNION ALL SELECT 'luxury', Brand, id, NULL, NULL, NULL, NULL FROM ({LEADS_BY_BRAND_LIST})"""

KNOWN_BRAND_COVERAGE = f"""WITH {CLEAN_CTES},
known AS (SELECT brand, bool_or(luxury) AS luxury FROM known_brands GROUP BY brand)
SELECT k.brand, k.luxury,
       (SELECT count(*) FROM cleaned c WHERE c.Brand = k.brand) AS catalog_rows,
       (SELECT count(*) FROM leads l WHERE l.Brand = k.brand) AS lead_documents
FROM known k"""
