"""Reference SQL (DuckDB dialect) for the matrix and statistics reports, used by the tests."""

_CELLS = "WITH cells AS (SELECT i, j, sum(v) AS v FROM matrix_entries GROUP BY i, j)\n"

SUMMED_CELLS_SQL = _CELLS + "SELECT i, j, v FROM cells"

TRANSPOSED_CELLS_SQL = _CELLS + "SELECT j AS i, i AS j, v FROM cells"

SPARSE_ROWS_SQL = (
    _CELLS
    + """
SELECT i, (SELECT max(j) + 1 FROM cells)::INT AS size,
       list(j::INT ORDER BY j) AS indices, list(v ORDER BY j) AS "values"
FROM cells GROUP BY i
"""
)

_BLOCKS = """
SELECT i // 1024 AS bi, j // 1024 AS bj,
  least(1024, (SELECT max(i) + 1 FROM {src}) - 1024 * (i // 1024))::INT AS n_rows,
  least(1024, (SELECT max(j) + 1 FROM {src}) - 1024 * (j // 1024))::INT AS n_cols,
  list({{'r': (i % 1024)::INT, 'c': (j % 1024)::INT, 'v': v}} ORDER BY i % 1024, j % 1024) AS cells
FROM {src} GROUP BY bi, bj
"""

MATRIX_BLOCKS_SQL = _CELLS + _BLOCKS.format(src="cells")

BLOCK_VIOLATIONS_SQL = (
    _CELLS
    + ", blocks AS ("
    + _BLOCKS.format(src="cells")
    + """)
SELECT bi, bj, 'repeated' AS problem FROM blocks GROUP BY bi, bj HAVING count(*) > 1
UNION ALL
SELECT bi, bj, 'cell' FROM blocks WHERE len(list_filter(cells, lambda x: x.r >= n_rows OR x.c >= n_cols)) > 0
"""
)

_GRAM = ", gram AS (SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v FROM cells a JOIN cells b ON a.i = b.i GROUP BY ALL)\n"

GRAM_MATRIX_SQL = _CELLS + _GRAM + "SELECT i, j, v FROM gram"

GRAM_MATRIX_BLOCKS_SQL = (
    _CELLS
    + _GRAM
    + """
SELECT i // 1024 AS bi, j // 1024 AS bj,
  least(1024, (SELECT max(j) + 1 FROM cells) - 1024 * (i // 1024))::INT AS n_rows,
  least(1024, (SELECT max(j) + 1 FROM cells) - 1024 * (j // 1024))::INT AS n_cols,
  list({'r': (i % 1024)::INT, 'c': (j % 1024)::INT, 'v': v} ORDER BY i % 1024, j % 1024) AS cells
FROM gram GROUP BY bi, bj
"""
)

SCALED_ABOVE_LIMIT_SQL = "SELECT i, j, v * 3 AS scaled FROM matrix_entries WHERE v * 3 > 10"

SCALED_TOTAL_SQL = "SELECT coalesce(sum(v * 3), 0.0) AS total FROM matrix_entries"

ROW_MATRIX_SHAPE_SQL = "SELECT count(*) AS n_rows, coalesce(max(len(features)), 0)::INT AS n_cols FROM dense_rows"

NONZERO_INDEXED_CELLS_SQL = """
SELECT i, j, v FROM (
  SELECT row_id AS i, (g.k - 1)::INT AS j, features[g.k] AS v
  FROM dense_rows, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS k) g
) WHERE v <> 0
"""

_STATS = """
SELECT (k - 1)::INT AS d, count(*) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
  coalesce(var_samp(v), 0.0) AS variance, sum(abs(v)) AS l1, sqrt(sum(v * v)) AS l2,
  count_if(v <> 0) AS nonzeros
FROM (SELECT g.k, features[g.k] AS v FROM {src}, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS k) g)
GROUP BY k
"""

DENSE_COLUMN_STATS_SQL = _STATS.format(src="dense_rows")

_MEASURES = r"""
WITH fields AS (
  SELECT line, string_split(line, ',') AS f FROM measure_lines
),
trimmed AS (
  SELECT line, len(f) AS n,
    regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS a, regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS b,
    regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS c, regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS d
  FROM fields
),
measures AS (
  SELECT [a::DOUBLE, b::DOUBLE, c::DOUBLE, d::DOUBLE] AS features FROM trimmed
  WHERE n >= 4
    AND regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
"""

MEASURE_VECTORS_SQL = _MEASURES + "SELECT features FROM measures"

MEASURE_COLUMN_STATS_SQL = _MEASURES + _STATS.format(src="measures")

LIBSVM_VECTORS_SQL = r"""
WITH data AS (
  SELECT string_split_regex(trim(line), ' +') AS t FROM libsvm_lines
  WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#')
),
parsed AS (
  SELECT t[1]::DOUBLE AS label,
    list_transform(t[2:], lambda x: (split_part(x, ':', 1)::INT - 1)) AS indices,
    list_transform(t[2:], lambda x: split_part(x, ':', 2)::DOUBLE) AS "values"
  FROM data
)
SELECT label, indices, "values", (SELECT max(list_max(indices)) + 1 FROM parsed)::INT AS size FROM parsed
"""
