"""Shared fragments of the DuckDB statements that restate queries in SQL.

The statements are independent restatements used to cross-check the Spark
plans: they number rows, tokenise with the same character class, and find
nearest targets with window functions instead of arrays.
"""

# Tokens of every posts row: rid (a row number), pos (from 0), word.
POST_TOKENS = """
docs AS (SELECT row_number() OVER () AS rid, * FROM posts),
arr AS (SELECT rid, collection, source_file, record_no, regexp_extract_all(text, '[A-Za-z0-9_]+') AS a
        FROM docs),
tok AS (SELECT rid, collection, source_file, record_no, generate_subscripts(a, 1) - 1 AS pos,
               lower(unnest(a)) AS word FROM arr)"""


def nearest(target: str) -> str:
    """Distance d of every token to the nearest ``target`` in its row (NULL: none)."""
    return f"""
dist AS (
  SELECT rid, collection, source_file, record_no, pos, word, least(
    pos - max(CASE WHEN word = '{target}' THEN pos END) OVER (
        PARTITION BY rid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    min(CASE WHEN word = '{target}' THEN pos END) OVER (
        PARTITION BY rid ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - pos) AS d
  FROM tok)"""


def lagged(target: str) -> str:
    """Cursor distance d of every non-target token (``lag`` CTE)."""
    return f"""
tk AS (SELECT *, (word = '{target}')::INT AS is_t FROM tok),
idx AS (SELECT *,
    coalesce(sum(is_t) OVER (PARTITION BY rid ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS tb,
    max(CASE WHEN is_t = 1 THEN pos END) OVER (PARTITION BY rid ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp,
    min(CASE WHEN is_t = 1 THEN pos END) OVER (PARTITION BY rid ORDER BY pos
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rp,
    sum(is_t) OVER (PARTITION BY rid) AS nt
  FROM tk),
nn AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY pos) AS j FROM idx WHERE is_t = 0),
near AS (SELECT *, CASE WHEN nt = 0 THEN NULL WHEN lp IS NULL THEN tb WHEN rp IS NULL THEN tb - 1
                        WHEN pos - lp <= rp - pos THEN tb - 1 ELSE tb END AS n FROM nn),
cur AS (SELECT *, j + least(0, min(n - j) OVER (PARTITION BY rid ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS c FROM near),
tpos AS (SELECT rid, pos AS tp, row_number() OVER (PARTITION BY rid ORDER BY pos) - 1 AS ti
         FROM tk WHERE is_t = 1),
lag AS (SELECT cur.rid, cur.collection, cur.source_file, cur.record_no, cur.pos, cur.word,
               abs(cur.pos - tpos.tp) AS d
        FROM cur LEFT JOIN tpos ON cur.rid = tpos.rid AND cur.c = tpos.ti)"""


def weight_expr(weight: int, d: str = "d") -> str:
    """SQL weight of distance ``d``: 0 presence, 1 inverse, 2 square root, 3 inverse square."""
    body = {0: "1.0::DOUBLE", 1: f"1.0::DOUBLE + 1.0::DOUBLE / {d}", 2: f"1.0::DOUBLE + sqrt({d})",
            3: f"1.0::DOUBLE + 1.0::DOUBLE / ({d} * {d})"}[weight]
    return f"CASE WHEN {d} IS NULL THEN 0.0::DOUBLE ELSE {body} END"


SCORE = "CASE WHEN s > 0 THEN s * pow(ln(s), 3) / a ELSE 0.0 END"


def word_scores(target: str, weight: int, source: str = "dist") -> str:
    """CTEs ``agg`` (word, s, a) and ``sc`` (word, s, a, score) over a distance CTE."""
    return f"""
agg AS (SELECT word, sum({weight_expr(weight)}) AS s, count(*) AS a
        FROM {source} WHERE word <> '{target}' GROUP BY word),
sc AS (SELECT word, s, a, {SCORE} AS score FROM agg)"""


def top(n: int, source: str = "sc") -> str:
    """Final SELECT of the ``n`` best words of a scores CTE."""
    return f"""
SELECT rank, word, score FROM (
  SELECT row_number() OVER (ORDER BY score DESC, word) AS rank, word, score FROM {source})
WHERE rank <= {n}"""


def ranking(target: str, weight: int, n: int = 100) -> str:
    """The whole ranked association query."""
    return f"WITH {POST_TOKENS}, {nearest(target)}, {word_scores(target, weight)} {top(n)}"


def presence_group_scores(target: str, group_expr: str) -> str:
    """CTE ``gsc`` (g, word, score) of presence scores within groups of rows."""
    return f"""
gdocs AS (SELECT row_number() OVER () AS rid, {group_expr} AS g, text FROM posts),
garr AS (SELECT rid, g, regexp_extract_all(text, '[A-Za-z0-9_]+') AS a FROM gdocs),
gtok AS (SELECT rid, g, lower(unnest(a)) AS word FROM garr),
ghas AS (SELECT rid, bool_or(word = '{target}') AS has FROM gtok GROUP BY rid),
gagg AS (SELECT g, word, sum(CASE WHEN has THEN 1.0 ELSE 0.0 END) AS s, count(*) AS a
         FROM gtok JOIN ghas USING (rid) WHERE word <> '{target}' AND g IS NOT NULL
         GROUP BY g, word),
gsc AS (SELECT g, word, {SCORE} AS score FROM gagg)"""
