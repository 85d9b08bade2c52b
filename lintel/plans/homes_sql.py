"""DuckDB CTEs and SQL fragments shared by the reference queries.

The SQL uses long format (one row per home and column) while the Spark jobs use wide format, so
the two implementations share no logic.
"""

IS_OUTLIER = "coalesce(gr_liv_area > 4000 AND NOT isnan(gr_liv_area) AND sale_price < 300000, false)"
STABLE_FOLD = "(('0x' || substr(md5('241:' || id), 1, 8))::BIGINT % 5)::INT"

# Aggregate a home's long-format rows into numeric and text feature lists, ordered by column name.
VALUE_LISTS = """
    list({number} ORDER BY col_name) FILTER (col_type <> 'string' AND treatment <> 'target')
        AS numeric_values,
    list({text} ORDER BY col_name) FILTER (col_type = 'string') AS text_values"""
UNCHANGED_VALUE_LISTS = VALUE_LISTS.format(number="try_cast(raw AS DOUBLE)", text="raw")

# Pearson's r of x and y and the population skewness of x; null where they are undefined.
PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"
SKEW = """CASE WHEN min(x) < max(x)
    THEN coalesce(skewness(x) * (count(x) - 2) / sqrt(count(x) * (count(x) - 1.0)), 0) END"""


def cells(table: str, keys: str) -> str:
    """Build SQL that unpivots non-key columns into `raw`, `text` and `number` (null if missing)."""
    return f"""
    SELECT *,
           CASE WHEN col_type = 'string' OR NOT isnan(try_cast(raw AS DOUBLE)) THEN raw END AS text,
           CASE WHEN col_type <> 'string' THEN try_cast(text AS DOUBLE) END AS number
    FROM (
        FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (raw FOR col_name IN (COLUMNS(* EXCLUDE ({keys}))))
    ) JOIN column_rules USING (col_name)"""


def build_pivot_sql(value_expr: str, column_specs: str) -> str:
    """Build aggregates that pivot long-format rows into columns given as `name` or `name:TYPE`."""
    return ", ".join(
        f"(max({value_expr}) FILTER (col_name = '{name}')){2 * colon}{sql_type} AS {name}"
        for name, colon, sql_type in (
            spec.partition(":") for spec in column_specs.split()
        )
    )


WITH_HOMES = f"""
WITH kept AS (SELECT * FROM homes_train WHERE NOT {IS_OUTLIER}),
priced AS (SELECT * FROM kept WHERE NOT isnan(sale_price)),
labelled AS (SELECT *, ln(1 + sale_price) AS label FROM priced WHERE sale_price > -1),
stacked AS (
    SELECT 'train' AS origin, * EXCLUDE (sale_price) FROM kept
    UNION ALL BY NAME SELECT 'score' AS origin, * FROM homes_score),
kept_cells AS ({cells("kept", "id")}),
kept_numbers AS (SELECT id, col_name, number FROM kept_cells WHERE col_type <> 'string'),
stacked_cells AS ({cells("stacked", "origin, id")})"""


def build_preparation_ctes(fit_query: str, transform_query: str, keys: str) -> str:
    """Extend `WITH_HOMES` with the `filled`, `coded` and `prepared` CTEs for `transform_query`."""
    return f"""{WITH_HOMES},
learning AS ({fit_query}),
applying AS ({transform_query}),
modes AS (
    SELECT col_name, first(text ORDER BY n DESC, text) AS mode
    FROM (SELECT col_name, text, count(*) AS n FROM learning WHERE text IS NOT NULL GROUP BY ALL)
    GROUP BY col_name),
fills AS (
    SELECT col_name,
           CASE fill_rule WHEN 'zero' THEN '0' WHEN 'typ' THEN 'Typ' WHEN 'mode' THEN mode END
           AS fill
    FROM column_rules LEFT JOIN modes USING (col_name)),
medians AS (
    SELECT lot.col_name, place.text AS neighborhood, quantile_cont(lot.number, 0.5) AS median
    FROM learning lot JOIN learning place USING (origin, id)
    WHERE lot.fill_rule = 'group_median' AND place.col_name = 'neighborhood' GROUP BY ALL),
own_medians AS (
    SELECT {keys}, medians.col_name, median
    FROM applying JOIN medians ON applying.col_name = 'neighborhood' AND text = neighborhood),
filled_inputs AS (
    SELECT {keys}, col_name, col_type, treatment, coalesce(text, fill, median::VARCHAR) AS text
    FROM applying JOIN fills USING (col_name) LEFT JOIN own_medians USING ({keys}, col_name)),
filled AS (
    FROM filled_inputs
    UNION ALL
    SELECT {keys}, 'total_sf', 'double', 'numeric',
           CASE WHEN count(text) = 3 THEN sum(try_cast(text AS DOUBLE))::VARCHAR END
    FROM filled_inputs WHERE col_name IN ('total_bsmt_sf', 'first_flr_sf', 'second_flr_sf')
    GROUP BY {keys}),
coded AS (
    SELECT {keys}, filled.col_name, treatment,
           CASE WHEN treatment = 'coded' THEN code_value::VARCHAR ELSE filled.text END AS text
    FROM filled LEFT JOIN level_codes ON level_codes.col_name = filled.col_name
        AND raw_level = filled.text),
quantities AS (
    SELECT {keys}, col_name, try_cast(text AS DOUBLE) AS x,
           CASE WHEN x >= -1 THEN (pow(1 + x, 0.3) - 1) / 0.3 END AS transformed
    FROM coded WHERE treatment IN ('numeric', 'coded')),
slots AS (
    SELECT col_name AS feature, col_name, NULL::VARCHAR AS raw_level
    FROM (SELECT col_name FROM column_rules WHERE treatment IN ('numeric', 'coded')
        UNION SELECT 'total_sf')
    UNION ALL
    SELECT col_name || '_' || raw_level, col_name, raw_level
    FROM (SELECT DISTINCT col_name, coalesce(text, fill) AS raw_level
          FROM learning JOIN fills USING (col_name) WHERE treatment = 'dummy')
    WHERE raw_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY raw_level <> '0', raw_level) > 1),
prepared AS (
    SELECT {keys}, col_name AS feature, transformed AS x FROM quantities
    UNION ALL
    SELECT {keys}, feature, (text IS NOT DISTINCT FROM raw_level)::DOUBLE
    FROM coded JOIN slots USING (col_name) WHERE treatment = 'dummy')"""


WITH_PREPARED = build_preparation_ctes(
    "FROM stacked_cells", "FROM stacked_cells", "origin, id"
)
TRAINING_CELLS = "FROM stacked_cells WHERE origin = 'train'"

CLASS_RANKS = """
    SELECT ms_sub_class, count(*) AS n_homes, avg(sale_price) AS mean_price,
           row_number() OVER (ORDER BY avg(sale_price), ms_sub_class)::INT AS class_code
    FROM priced WHERE ms_sub_class IS NOT NULL GROUP BY ms_sub_class"""
