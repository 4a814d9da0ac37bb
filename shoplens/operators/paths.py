"""Click paths: ordered pageview sequences within sessions.

Reports that need pageviews in order (consecutive transitions, the path
itself, an ordered funnel) never gather a whole session into one task:
one visit, such as a monitoring robot, may hold a large share of all hits.
Instead every session is cut into *chunks*, ranges of pageview ids of
bounded size:

1. group by (session, chunk) and collect that chunk's hits as a set, which
   also drops repeated deliveries on the map side;
2. sort each chunk's small array and summarise it (its inner transitions,
   first and last URL, or a step-transition function);
3. group by session and stitch the chunk summaries in chunk order.

Step 3 holds one small record per chunk, so a session spanning the whole
id range costs (id range / chunk width) records, never all of its hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.common import PAGEVIEW, SESSION

# Target number of pageviews per chunk of the id range.
ROWS_PER_CHUNK = 100_000


def with_id_chunk(df: DataFrame, id_col: str = PAGEVIEW, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``chunk``: the id's slot among equal-width ranges of the id span,
    with about ``rows_per_chunk`` rows per range on average.

    Width and offset come from one aggregate over the id column, used as
    scalar subqueries (Spark merges them into a single scan).
    """
    lo = df.agg(F.min(id_col)).scalar()
    hi = df.agg(F.max(id_col)).scalar()
    n = df.agg(F.count(id_col)).scalar()
    slots = F.greatest(F.lit(1).cast("bigint"), n.cast("bigint") / F.lit(rows_per_chunk)).cast("bigint")
    width = F.greatest(F.lit(1).cast("bigint"), ((hi - lo) / slots).cast("bigint") + F.lit(1))
    return df.withColumn("chunk", ((F.col(id_col) - lo) / width).cast("bigint"))


def chunk_hits(pageviews: DataFrame, value: Column, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per (session, chunk): ``hits``, the sorted distinct array of
    ``struct(id, v)`` over the chunk's pageviews, plus first and last hit
    time.  Repeated deliveries collapse inside the set."""
    pv = with_id_chunk(
        pageviews.select(PAGEVIEW, SESSION, "created_at", value.alias("v")), PAGEVIEW, rows_per_chunk
    )
    return pv.groupBy(SESSION, "chunk").agg(
        F.array_sort(F.collect_set(F.struct(F.col(PAGEVIEW).alias("id"), F.col("v")))).alias("hits"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def _consecutive(arr: Column, make) -> Column:
    """``make(a, b)`` for each pair of consecutive elements of ``arr``."""
    n = F.size(arr) - F.lit(1)
    return F.zip_with(F.slice(arr, 1, n), F.slice(arr, 2, n), make)


def session_transitions(pageviews: DataFrame, exits: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row per consecutive pair of distinct pageviews of a session, in
    id order: ``website_session_id, from_url, to_url, to_exit``.

    With ``exits`` each session also gives one row from its last URL with
    ``to_exit`` true (and ``to_url`` NULL).
    """
    chunks = chunk_hits(pageviews, F.col("pageview_url"), rows_per_chunk).select(
        SESSION,
        "chunk",
        _consecutive(
            F.col("hits"),
            lambda a, b: F.struct(a["v"].alias("from_url"), b["v"].alias("to_url")),
        ).alias("pairs"),
        F.col("hits")[0]["v"].alias("first_url"),
        F.element_at("hits", -1)["v"].alias("last_url"),
    )
    inner = chunks.select(SESSION, F.explode("pairs").alias("p")).select(
        SESSION, F.col("p.from_url"), F.col("p.to_url"), F.lit(False).alias("to_exit")
    )
    stitched = chunks.groupBy(SESSION).agg(
        F.array_sort(F.collect_list(F.struct("chunk", "first_url", "last_url"))).alias("chunks")
    )
    across = stitched.select(
        SESSION,
        F.explode(
            _consecutive(
                F.col("chunks"),
                lambda a, b: F.struct(a["last_url"].alias("from_url"), b["first_url"].alias("to_url")),
            )
        ).alias("p"),
    ).select(SESSION, F.col("p.from_url"), F.col("p.to_url"), F.lit(False).alias("to_exit"))
    result = inner.unionByName(across)
    if exits:
        leave = stitched.select(
            SESSION,
            F.element_at("chunks", -1)["last_url"].alias("from_url"),
            F.lit(None).cast("string").alias("to_url"),
            F.lit(True).alias("to_exit"),
        )
        result = result.unionByName(leave)
    return result


def page_transition_counts(pageviews: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """How often visitors go from each page directly to each next page
    within a session (a page followed by itself included), and in how many
    sessions.  NULL URL is a value of its own."""
    return (
        session_transitions(pageviews, exits=False, rows_per_chunk=rows_per_chunk)
        .groupBy("from_url", "to_url")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct(SESSION).alias("sessions"))
    )


def session_paths(pageviews: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each session's click path: the URLs of its distinct pageviews in id
    order (NULL URLs and reloads kept), its length and first and last hit
    time.

    The path of a session is one value, so its size is that session's
    number of hits; everything before the final stitch is bounded by the
    chunk size.
    """
    chunks = chunk_hits(pageviews, F.col("pageview_url"), rows_per_chunk)
    return (
        chunks.groupBy(SESSION)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("chunk", F.transform("hits", lambda h: h["v"]).alias("urls")))
            ).alias("chunks"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            SESSION,
            F.flatten(F.transform("chunks", lambda c: c["urls"])).alias("path"),
            "first_seen",
            "last_seen",
        )
        .select(
            SESSION,
            F.size("path").cast("bigint").alias("pageviews"),
            "first_seen",
            "last_seen",
            "path",
        )
    )


def session_path_parts(pageviews: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each session's click path as ordered parts of bounded size: one row
    per (session, part) with the part's URLs in pageview-id order, so even
    a session with millions of hits is many modest rows, never one huge
    value.  Concatenating a session's parts by ``part`` gives its path.
    """
    chunks = chunk_hits(pageviews, F.col("pageview_url"), rows_per_chunk)
    return chunks.select(
        SESSION,
        F.col("chunk").alias("part"),
        F.size("hits").cast("bigint").alias("pageviews"),
        "first_seen",
        "last_seen",
        F.transform("hits", lambda h: h["v"]).alias("urls"),
    )


def ordered_step_state(pageviews: DataFrame, step: Column, n_steps: int, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per session with at least one step hit, ``reached``: the number of
    ordered steps matched (step k counts once steps 1..k were hit at
    strictly increasing pageview ids).

    ``step`` maps a pageview to its step number (1..n_steps) or NULL.
    Greedy earliest matching is exact here.  Each chunk is folded into a
    transition function over the states 0..n_steps (an array of
    n_steps + 1 ints); per session the chunk functions are composed in
    chunk order, starting from state 0.
    """
    hits = pageviews.select(PAGEVIEW, SESSION, "created_at", step.alias("__step")).where(
        F.col("__step").isNotNull()
    )
    chunks = chunk_hits(hits, F.col("__step"), rows_per_chunk)
    identity = F.array(*[F.lit(i) for i in range(n_steps + 1)])
    folded = chunks.select(
        SESSION,
        "chunk",
        F.aggregate(
            "hits",
            identity,
            lambda acc, h: F.transform(acc, lambda q: F.when(q == h["v"] - 1, h["v"]).otherwise(q)),
        ).alias("f"),
    )
    return (
        folded.groupBy(SESSION)
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "f"))).alias("fs"))
        .select(
            SESSION,
            F.aggregate("fs", F.lit(0), lambda state, c: F.element_at(c["f"], state + 1)).alias("reached"),
        )
    )


def _state(url: Column) -> Column:
    """State key of a URL: ``'u' + url``, or ``'n'`` for a NULL URL."""
    return F.when(url.isNull(), F.lit("n")).otherwise(F.concat(F.lit("u"), url))


EXIT_STATE = "x"


def absorption_probability(
    transitions: DataFrame,
    target_state: str,
    work_dir: str,
    exit_state: str = EXIT_STATE,
    tolerance: float = 1e-10,
    max_rounds: int = 64,
) -> DataFrame:
    """Probability of reaching ``target_state`` before ``exit_state`` from
    every other state of a Markov chain given by transition counts
    ``(src, dst, n)``.  Both named states absorb.

    With self-loops folded in, h = J h + c where J(u, v) = P(u, v) / (1 -
    P(u, u)) over transient v != u and c(u) = P(u, target) / (1 - P(u, u)).
    The series sum J^i c is summed by repeated squaring on the *core*
    (states that some transient state leads to): x_2k = x_k + J^k x_k and
    J^2k = J^k J^k, so round r covers 2^r steps.  States nothing leads to
    (landing-only variants) need one last pass.

    Each round is a join and an aggregation whose result (J^k and x_k in
    one table) is written under ``work_dir`` and read back, which cuts the
    lineage.  It stops once the largest row sum of J^k, squared, is below
    ``tolerance``: that bounds what the last x still misses, as h <= 1.
    Returns ``(state, h)`` for every source state, ``h = 1`` for the
    target.
    """
    spark = transitions.sparkSession
    counts = transitions.groupBy("src", "dst").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("total"))
    probs = counts.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("p"))
    transient = probs.where(F.col("src") != F.lit(target_state))
    per_src = transient.groupBy("src").agg(
        F.sum(F.when(F.col("dst") == F.col("src"), F.col("p")).otherwise(F.lit(0.0))).alias("stay"),
        F.sum(F.when(F.col("dst") == F.lit(target_state), F.col("p")).otherwise(F.lit(0.0))).alias("hit"),
    )
    base = per_src.select(
        "src",
        F.lit(None).cast("string").alias("dst"),
        (F.col("hit") / (F.lit(1.0) - F.col("stay"))).alias("w"),
    )
    edges = (
        transient.where(
            (F.col("dst") != F.col("src"))
            & (F.col("dst") != F.lit(target_state))
            & (F.col("dst") != F.lit(exit_state))
        )
        .join(per_src.select("src", "stay"), "src")
        .select("src", "dst", (F.col("p") / (F.lit(1.0) - F.col("stay"))).alias("w"))
    )
    # Rows with dst NULL hold c (and later x); the others hold J.
    path = f"{work_dir.rstrip('/')}/chain"
    edges.unionByName(base).write.mode("errorifexists").parquet(path)
    chain = spark.read.parquet(path)
    j = chain.where(F.col("dst").isNotNull())
    c = chain.where(F.col("dst").isNull()).select("src", F.col("w").alias("c"))
    core = j.select(F.col("dst").alias("src")).distinct()
    state = chain.join(core, "src", "left_semi")
    for r in range(max_rounds):
        a = state.where(F.col("dst").isNotNull())
        x = state.where(F.col("dst").isNull()).select("src", F.col("w").alias("x"))
        # ||J^k|| (largest row sum) bounds what x_2k still misses by ||J^k||^2,
        # since every h is at most 1; stop before squaring when that is small.
        worst = a.groupBy("src").agg(F.sum("w").alias("rowsum")).agg(F.max("rowsum")).first()[0]
        step = (
            a.join(x.select(F.col("src").alias("dst"), F.col("x").alias("xv")), "dst")
            .groupBy("src")
            .agg(F.sum(F.col("w") * F.col("xv")).alias("ax"))
        )
        x_next = x.join(step, "src", "left").select(
            "src",
            F.lit(None).cast("string").alias("dst"),
            (F.col("x") + F.coalesce("ax", F.lit(0.0))).alias("w"),
        )
        round_path = f"{path}-round-{r}"
        if worst is None or worst * worst < tolerance:
            x_next.write.mode("errorifexists").parquet(round_path)
            state = spark.read.parquet(round_path)
            break
        left = a.select("src", F.col("dst").alias("mid"), F.col("w").alias("w1"))
        right = a.select(F.col("src").alias("mid"), "dst", F.col("w").alias("w2"))
        a_next = (
            left.join(right, "mid")
            .groupBy("src", "dst")
            .agg(F.sum(F.col("w1") * F.col("w2")).alias("w"))
            .where(F.col("w") > F.lit(0.0))
        )
        a_next.unionByName(x_next).write.mode("errorifexists").parquet(round_path)
        state = spark.read.parquet(round_path)
    h_core = state.where(F.col("dst").isNull()).select(F.col("src").alias("dst"), F.col("w").alias("hv"))
    through = j.join(h_core, "dst").groupBy("src").agg(F.sum(F.col("w") * F.col("hv")).alias("jh"))
    h = c.join(through, "src", "left").select(
        "src", (F.col("c") + F.coalesce("jh", F.lit(0.0))).alias("h")
    )
    target = probs.where(F.col("src") == F.lit(target_state)).select("src").distinct()
    return h.unionByName(target.select("src", F.lit(1.0).alias("h"))).withColumnRenamed("src", "state")


def page_conversion_probability(
    pageviews: DataFrame,
    work_dir: str,
    target_url: str = "/thank-you-for-your-order",
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Probability that a visitor on each page eventually reaches the
    target page, from observed page-to-page transitions (the last page of a
    session leads to exit).  One row per URL seen, with its distinct
    pageviews.  ``work_dir`` is a fresh shared folder for the solver's
    intermediate tables."""
    spark = pageviews.sparkSession
    steps = session_transitions(pageviews, exits=True, rows_per_chunk=rows_per_chunk)
    counted = steps.groupBy(
        _state(F.col("from_url")).alias("src"),
        F.when(F.col("to_exit"), F.lit(EXIT_STATE)).otherwise(_state(F.col("to_url"))).alias("dst"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # The one pass over the pageviews; everything below reads this small table.
    path = f"{work_dir.rstrip('/')}/transitions"
    counted.write.mode("errorifexists").parquet(path)
    transitions = spark.read.parquet(path)
    h = absorption_probability(transitions, "u" + target_url, work_dir)
    # Every distinct pageview leaves its page exactly once (to the next page
    # or to exit), so a page's visits are its outgoing transitions.
    visits = transitions.groupBy(F.col("src").alias("state")).agg(F.sum("n").alias("visits"))
    return visits.join(h, "state", "left").select(
        F.when(F.col("state") == F.lit("n"), F.lit(None).cast("string"))
        .otherwise(F.expr("substring(state, 2)"))
        .alias("pageview_url"),
        "visits",
        F.col("h").alias("conversion_probability"),
    )


# --- Check SQL (DuckDB) over the raw feeds, as tests of the reports ------
# Plain window-function forms; they gather each session whole, which the
# chunked Spark plans above avoid.

PAGE_TRANSITION_COUNTS_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
     t AS (SELECT website_session_id, pageview_url AS from_url,
                  lead(pageview_url) OVER w AS to_url,
                  lead(website_pageview_id) OVER w AS next_id
           FROM pv
           WINDOW w AS (PARTITION BY website_session_id ORDER BY website_pageview_id))
SELECT from_url, to_url,
       CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM t WHERE next_id IS NOT NULL
GROUP BY 1, 2
"""

SESSION_PATHS_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews)
SELECT website_session_id,
       CAST(COUNT(*) AS BIGINT) AS pageviews,
       MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       list(pageview_url ORDER BY website_pageview_id) AS path
FROM pv GROUP BY 1
"""
