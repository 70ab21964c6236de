"""Shared common table expressions (CTEs) for the reference SQL that accompanies the queries.

They define the expected results as simply as possible and are not designed to scale.
"""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def tokens(table: str, id_col: str, text_col: str) -> str:
    """Build CTEs ``tokens`` (with ``place`` and ``is_id``) and ``label_rows`` for a text column."""
    return f"""
texts AS (
  SELECT * EXCLUDE ({text_col}), string_split(rtrim({text_col}, ' '), ' ') AS parts
  FROM {table} WHERE {text_col} = '' OR rtrim({text_col}, ' ') <> ''),
tokens AS (
  SELECT *, regexp_full_match(token, '[0-9]+') AS is_id
  FROM (SELECT * EXCLUDE (parts), unnest(parts) AS token, generate_subscripts(parts, 1) AS place
        FROM texts)),
label_rows AS (
  SELECT *, token AS label, try_cast(coalesce(last_id, '0') AS BIGINT) AS record_id
  FROM (SELECT *, last_value(CASE WHEN is_id THEN token END IGNORE NULLS)
                    OVER (PARTITION BY {id_col} ORDER BY place) AS last_id
        FROM tokens)
  WHERE NOT is_id)"""


def parsed_lines_cte(table: str, dim: int) -> str:
    """Build CTE ``parsed``: each line with its vector ``v`` and, if invalid, a ``reason``."""
    return f"""
parsed AS (
  SELECT *, CASE
    WHEN line_text IS NULL THEN 'missing'
    WHEN regexp_full_match(line_text, '[ ,]*') THEN 'blank'
    WHEN len(list_filter(v, lambda c: isfinite(c))) < len(v) THEN 'bad_number'
    WHEN len(v) <> {dim} THEN 'wrong_dimension' END AS reason
  FROM (SELECT *, list_transform(string_split(rtrim(line_text, ','), ','), lambda field:
          CASE WHEN regexp_full_match(field, '{_NUMBER_PATTERN}') THEN try_cast(field AS DOUBLE) END) AS v
        FROM {table}))"""


def _vectors_cte(
    name: str, table: str, id_col: str, column: str, dim: int, extra_cols: str = ""
) -> str:
    return f"""
{name} AS MATERIALIZED (
  SELECT {id_col} AS id, {column}::DOUBLE[] AS v {extra_cols} FROM {table}
  WHERE len({column}) = {dim} AND len(list_filter({column}, lambda c: isfinite(c))) = {dim})"""


LINE_LABELS_CTE = tokens("class_lines", "line_id", "line_text")
DOCUMENT_LABELS_CTE = tokens("documents", "doc_id", "text")
FEATURES_CTE = _vectors_cte(
    "points", "feature_vectors", "vector_id", "v", 32, ", collection_id, label"
)
EMBEDDINGS_CTE = _vectors_cte(
    "points", "embeddings", "vec_id", "embedding", 64, ", label"
)
PROBES_CTE = _vectors_cte("centers", "probe_vectors", "probe_id", "v", 32)
PICKUPS_CTE = """
points AS MATERIALIZED (
  SELECT DISTINCT pickup_id AS id, [x, y] AS v, * FROM pickups WHERE isfinite(x) AND isfinite(y))"""
DEPOTS_CTE = """
centers AS (
  SELECT depot_id AS id, [x, y] AS v, x, y FROM depots WHERE isfinite(x) AND isfinite(y))"""


def distance(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between two lists, summing squares left to right."""
    squared_diffs = f"list_transform({a}, lambda c, i: (c - {b}[i]) * (c - {b}[i]))"
    return f"sqrt(list_reduce({squared_diffs}, lambda total, square: total + square))"


def served(centers: str = "centers", key: str = "id", points: str = "points") -> str:
    """Build CTE ``served(id, center, dist)``: each point's nearest center, identified by ``key``."""
    return f"""
served AS (
  SELECT id, best.center, best.dist
  FROM (SELECT p.id, min({{'dist': {distance("p.v", "c.v")}, 'center': c.{key}}}) AS best
        FROM {points} p LEFT JOIN {centers} c ON true GROUP BY p.id))"""


def traversal_cte(
    name: str, source: str, k: int | None, radius: float = 0, gap: str = "'inf'"
) -> str:
    """Build CTE ``name(g, rnk, id, v, gap, radius)``: farthest-first centers per group ``g``.

    ``gap`` is a SQL expression for the distance from each ``source`` point to any existing centers.
    """
    limit_condition = "true" if k is None else f"w.rnk < {k}"
    return f"""
{name}_walk(g, rnk, id, v, gap) AS (
  SELECT g, 0::BIGINT, id, v, {gap}::DOUBLE FROM ({source})
  UNION ALL
  SELECT w.g, w.rnk + 1, w.id, w.v, least(w.gap, {distance("w.v", "c.v")})
  FROM {name}_walk w
  JOIN (SELECT g, arg_min(v, (-gap, id)) AS v, max(gap) AS gap FROM {name}_walk GROUP BY g) c
    ON c.g = w.g
  WHERE c.gap > {radius} AND {limit_condition}),
{name} AS MATERIALIZED (
  SELECT *, lead(gap) OVER (PARTITION BY g ORDER BY rnk) AS radius
  FROM (SELECT g, rnk, arg_min(id, (-gap, id)) AS id, arg_min(v, (-gap, id)) AS v, max(gap) AS gap
        FROM {name}_walk GROUP BY g, rnk)
  QUALIFY radius IS NOT NULL)"""


def greedy_pairs_cte(name: str, source: str, n_pairs: int, owner: str = "id") -> str:
    """Build CTE ``name(g, rnk, id, v)``: the endpoints of each group's farthest pairs, in order.

    Pairs are selected greedily, using each ``owner`` at most once. Fewer than ``2 * n_pairs``
    points are in use before any step, so a pair with that many longer competing pairs is pruned.
    """
    group_cols = "g, id_a" if owner == "id" else "g, owner_a, owner_b"
    return f"""
{name}_points AS MATERIALIZED ({source}),
{name}_all AS MATERIALIZED (
  SELECT a.g, a.id AS id_a, b.id AS id_b, a.{owner} AS owner_a, b.{owner} AS owner_b,
         list_distance(a.v, b.v) AS dist
  FROM {name}_points a JOIN {name}_points b
    ON a.g = b.g AND a.id < b.id AND a.{owner} <> b.{owner}),
{name}_pairs AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY dist DESC, id_a, id_b) AS place
  FROM {name}_all
  JOIN (SELECT {group_cols}, list_min(max(dist, {2 * n_pairs})) AS low FROM {name}_all GROUP BY ALL)
    USING ({group_cols})
  WHERE dist >= low),
{name}_walk(g, step, place, used) AS (
  SELECT g, 0::BIGINT, place, [owner_a, owner_b]
  FROM (SELECT min(place) AS place FROM {name}_pairs GROUP BY g) JOIN {name}_pairs USING (place)
  UNION ALL
  SELECT g, step + 1, place, used || [owner_a, owner_b]
  FROM (SELECT min(p.place) AS place FROM {name}_walk JOIN {name}_pairs p USING (g)
        WHERE step + 1 < {n_pairs} AND owner_a NOT IN used AND owner_b NOT IN used GROUP BY g)
  JOIN {name}_pairs USING (place) JOIN (SELECT g, step, used FROM {name}_walk) USING (g)),
{name} AS MATERIALIZED (
  SELECT g, 2 * step + (id = id_b)::INT AS rnk, id, v
  FROM {name}_walk JOIN {name}_pairs USING (g, place) JOIN {name}_points USING (g)
  WHERE id IN (id_a, id_b))"""


def matching(name: str, source: str, k: int) -> str:
    """Build CTE ``name(g, rnk, id, v)``: ``k`` points per group, by farthest pairs, then by id."""
    return f"""{greedy_pairs_cte(f"{name}_ends", source, k // 2)},
{name} AS MATERIALIZED (
  SELECT p.g, p.id, p.v, row_number() OVER (
    PARTITION BY p.g ORDER BY CASE WHEN n > {k} THEN e.rnk END NULLS LAST, p.id) - 1 AS place,
    place AS rnk
  FROM (SELECT *, count(*) OVER (PARTITION BY g) AS n FROM {name}_ends_points) p
  LEFT JOIN {name}_ends e ON e.g = p.g AND e.id = p.id
  QUALIFY place < {k})"""


def spread(name: str, source: str) -> str:
    """Build a CTE of pairwise distance statistics per group.

    The result is ``name(g, n_points, n_pairs, avg_dist, min_dist, diameter)``.
    """
    return f"""
{name} AS (
  SELECT g, count(DISTINCT id) AS n_points, count(dist) AS n_pairs, avg(dist) AS avg_dist,
         min(dist) AS min_dist, coalesce(max(dist), 0) AS diameter
  FROM (SELECT a.g, a.id, {distance("a.v", "b.v")} AS dist
        FROM ({source}) a LEFT JOIN ({source}) b ON a.g = b.g AND a.id < b.id)
  GROUP BY g)"""


def whole(coordinate: str) -> str:
    """Scale a coordinate to an integer for orientation tests. Exact for magnitudes 1 to 512."""
    return f"({coordinate} * pow(2, 52))::HUGEINT"


def turn(a: str, b: str, p: str) -> str:
    """Return SQL for an orientation test: positive if ``p`` is left of the line ``a`` to ``b``.

    All three points must have integer coordinates ``i`` and ``j``.
    """
    return f"(({b}.i - {a}.i) * ({p}.j - {a}.j) - ({b}.j - {a}.j) * ({p}.i - {a}.i))"


def hull(source: str) -> str:
    """Build CTE ``hull(g, pos, x, y, id, v, a, b)``: the convex hull of each group.

    Each row holds a vertex ``a`` and the next vertex ``b``. Uses Quickhull: each edge is split at
    the farthest point to its right until no such points remain.
    """
    return f"""
spots AS MATERIALIZED (
  SELECT DISTINCT g, {{'i': {whole("x")}, 'j': {whole("y")}, 'x': x, 'y': y}} AS p FROM ({source})),
chords(g, a, b, depth) AS (
  SELECT DISTINCT g, unnest([low, high]), unnest([high, low]), 0
  FROM (SELECT g, min(p) AS low, max(p) AS high FROM spots GROUP BY g)
  UNION ALL
  SELECT g, unnest([a, far]), unnest([far, b]), depth + 1
  FROM (SELECT g, a, b, depth, arg_min(p, ({turn("a", "b", "p")}, p.i, p.j)) AS far
        FROM chords JOIN spots USING (g) WHERE {turn("a", "b", "p")} < 0
        GROUP BY g, a, b, depth)),
hull AS MATERIALIZED (
  SELECT g, a, b, a.x, a.y, [a.x, a.y] AS v, row_number() OVER (
    PARTITION BY g ORDER BY CASE WHEN a < b THEN a END NULLS LAST, a DESC) - 1 AS pos, pos AS id
  FROM (SELECT g, a, arg_max(b, depth) AS b FROM chords GROUP BY g, a))"""
