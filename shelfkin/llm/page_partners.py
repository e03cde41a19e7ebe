"""Find each page's partner: the nearest non-duplicate page on the same host that shares lines with it.

Pages are shuffled as outlines, with each line replaced by a 128-bit digest, and sorted by host and path. Most match an
adjacent page. Consecutive pages that are duplicates or versions of each other form a *run*, which counts as one search
step, so large sets of duplicates are never compared pairwise. The remaining pages skip to the nearest run containing
one of their lines, then search an expanding window until each direction yields a partner or runs out of candidates.
"""

from functools import partial, reduce
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfkin.llm.adjacency import with_adjacent_rows, with_running_count
from shelfkin.llm.alignment import find_lcs_indices
from shelfkin.llm.batches import map_columns
from shelfkin.llm.html_lines import LineRole
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_result,
)

# A page with the same title or path that shares at least this fraction of the text is a version of the same article.
DUPLICATE_THRESHOLD = 0.8
# The search window grows by at least this factor on each iteration.
SEARCH_GROWTH_FACTOR = 8
PAIRS_PER_TASK = 10_000
# Each line's postings are sorted in blocks of runs, so that a line found across a whole host does not skew one task.
RUNS_PER_BLOCK = 50_000
PAGE_KEY_COLUMNS = ["url", "tag"]
OUTLINE_SCHEMA = "title string, lines array<binary>, sizes array<int>"
_COMPARISON_COLUMNS = [*PAGE_KEY_COLUMNS, "host", "path", "title", "lines", "sizes"]
_ADJACENT_MATCH_SCHEMA = (
    "partner_url string, shared array<int>, starts_run boolean, searches boolean"
)
_CANDIDATE_MATCH_SCHEMA = "shared array<int>, nearness int"


def build_outline(
    title: str, lines: list[str], roles: list[int]
) -> tuple[str, list[bytes], list[int]]:
    """Return the title, line digests and line sizes. Lines marked as boilerplate have size 0."""
    boilerplate_mask = int(LineRole.FURNITURE)
    sizes = [
        0 if role & boilerplate_mask else len(line) for line, role in zip(lines, roles)
    ]
    return title, [xxh3_128_digest(line.encode()) for line in lines], sizes


def find_partners(outlines: DataFrame) -> DataFrame:
    """Return one row per page that has a partner, with `PAGE_KEY_COLUMNS`, `partner_url` and `shared` line indices.

    `outlines` must contain `PAGE_KEY_COLUMNS`, `host`, `path`, a sort `key` and the columns of `OUTLINE_SCHEMA`. Rows
    with the same `tag` are treated as one page.
    """
    adjacent_results = materialize_result(
        outlines.sparkSession, lambda: _match_adjacent_pages(outlines)
    )
    adjacent_matches = adjacent_results.filter("partner_url IS NOT NULL").select(
        *PAGE_KEY_COLUMNS, "partner_url", "shared"
    )
    match_dfs = (
        []
        if adjacent_results.filter("searches").isEmpty()
        else _search_partners(adjacent_results.drop("partner_url", "shared"))
    )
    if not match_dfs:
        return adjacent_matches
    nearest_matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy(*PAGE_KEY_COLUMNS)
        .agg(F.min("hit").alias("hit"))
    )
    return adjacent_matches.union(
        nearest_matches.select(*PAGE_KEY_COLUMNS, "hit.partner_url", "hit.shared")
    )


def _match_adjacent_pages(outlines: DataFrame) -> DataFrame:
    outlines = materialize(outlines.filter(F.size("lines") > 0))
    with_neighbors = with_adjacent_rows(outlines, "key", _COMPARISON_COLUMNS).filter(
        "NOT tag <=> previous.tag"
    )
    input_columns = [F.struct(*_COMPARISON_COLUMNS), "previous", "next"]
    return map_columns(
        with_neighbors,
        outlines.columns,
        input_columns,
        _ADJACENT_MATCH_SCHEMA,
        partial(map, _compare_with_adjacent),
    )


def _search_partners(adjacent_results: DataFrame) -> list[DataFrame]:
    """Return DataFrames with the nearest match (`hit`) in each direction (`side`) for pages that need a search."""
    pages = materialize(
        with_running_count(adjacent_results, "key", "starts_run", "run")
    )
    pending = pages.filter("searches")
    line_index = materialize_result(
        pages.sparkSession, lambda: _build_line_run_index(pages)
    )
    min_columns = ("low", "before", "after")
    max_high = F.max("high").alias("high")
    search_bounds = line_index.groupBy("run").agg(
        *[F.min(name).alias(name) for name in min_columns], max_high
    )
    # Measure path similarity from the first path in the run, so that identical pages choose the same partner.
    runs = (
        pending.groupBy("run")
        .agg(F.min("path").alias("run_path"), F.count("*").alias("n"))
        .join(search_bounds, "run")
    )
    pending = lookup(
        pending, materialize(runs), "run", counted_in="n", rows_per_task=PAIRS_PER_TASK
    )
    max_distance = F.when(F.col("side") < 0, F.col("run") - F.col("low")).otherwise(
        F.col("high") - F.col("run")
    )
    skipped_runs = F.when(F.col("side") < 0, F.col("before")).otherwise(F.col("after"))
    pending = pending.withColumn("side", F.explode(F.lit([-1, 1])))
    pending = pending.select(
        *_COMPARISON_COLUMNS,
        "run",
        "run_path",
        "side",
        skipped_runs.alias("skipped"),
        max_distance.alias("reach"),
    )

    match_dfs = _search_expanding_window(pending, pages.filter("starts_run"))
    if match_dfs:
        pending = pending.join(
            reduce(DataFrame.union, match_dfs), PAGE_KEY_COLUMNS, "anti"
        )
    # A run is represented by its first page, which may lack the template that later pages have (e.g. a print view).
    return match_dfs + _search_expanding_window(
        pending, pages.filter("NOT starts_run").join(line_index, "tag", "semi")
    )


def _build_line_run_index(pages: DataFrame) -> DataFrame:
    """Build an inverted index with one row per run and line that could produce a partner.

    Each row holds a page in the run that contains the line, and the first and last runs that contain it. `before` and
    `after` count the adjacent runs known not to contain the line, and are null if no further run contains it. Lines
    that occur in only one run, or only in pages with identical lines, are excluded.
    """
    page_lines = pages.withColumn("content", F.xxhash64("lines")).withColumn(
        "line", F.explode("lines")
    )
    page_lines = page_lines.select(
        "run", "tag", "content", F.xxhash64("host", "line").alias("line")
    )
    content_hash_bounds = [
        F.min("content").alias("one"),
        F.max("content").alias("another"),
    ]
    postings = materialize(
        page_lines.groupBy("line", "run").agg(
            F.min("tag").alias("tag"), *content_hash_bounds
        )
    )
    run_bounds = [F.min("run").alias("low"), F.max("run").alias("high")]
    has_distinct_content = F.min("one") < F.max("another")
    line_spans = postings.groupBy("line").agg(
        *run_bounds, has_distinct_content.alias("varies"), F.count("*").alias("n")
    )
    line_index = lookup(
        postings,
        materialize(line_spans.filter("low < high AND varies")),
        "line",
        counted_in="n",
    )

    run, block = F.col("run"), F.col("block")
    window = Window.partitionBy("line", "block").orderBy("run")
    gap_before = F.when(
        F.col("low") < run, run - F.coalesce(F.lag(run).over(window), block - 1) - 1
    )
    gap_after = F.when(
        run < F.col("high"),
        F.coalesce(F.lead(run).over(window), block + RUNS_PER_BLOCK) - run - 1,
    )
    line_index = line_index.withColumn("block", run - run % RUNS_PER_BLOCK)
    return line_index.select(
        "run",
        "tag",
        "low",
        "high",
        gap_before.alias("before"),
        gap_after.alias("after"),
    )


def _search_expanding_window(
    pending: DataFrame, candidates: DataFrame
) -> list[DataFrame]:
    """Search `candidates` in increasingly distant runs until each pending row has a match or exhausts its `reach`."""
    candidates_by_run = candidates.select(
        F.col("run").alias("target"),
        "key",
        F.struct(*_COMPARISON_COLUMNS).alias("other"),
    )
    match_struct = F.struct(
        (-F.col("nearness")).alias("rank"), "distance", "key", "partner_url", "shared"
    )
    passthrough_columns = [
        *PAGE_KEY_COLUMNS,
        "side",
        "distance",
        "key",
        F.col("other.url").alias("partner_url"),
    ]
    match_dfs = []
    n_searched = 0
    skipped_runs = F.col("skipped")
    while True:
        pending, n_pending = materialize_with_count(
            pending.filter(skipped_runs + n_searched < F.col("reach"))
        )
        if not n_pending:
            return match_dfs
        window_end = max(
            n_searched * SEARCH_GROWTH_FACTOR, PAIRS_PER_TASK // n_pending, 1
        )
        distances = F.sequence(
            skipped_runs + n_searched + 1, F.least(skipped_runs + window_end, "reach")
        )
        probes = pending.withColumn("distance", F.explode(distances))
        probes = probes.withColumn(
            "target", F.col("run") + F.col("side") * F.col("distance")
        )
        # Hint a sort-merge join: Spark estimates size from the few pre-explode rows and would broadcast any number of probes.
        pairs = lookup(
            probes.hint("merge"),
            candidates_by_run,
            "target",
            rows_per_task=PAIRS_PER_TASK,
        )
        evaluated_pairs = map_columns(
            pairs,
            passthrough_columns,
            [F.struct(*_COMPARISON_COLUMNS), "other", "run_path"],
            _CANDIDATE_MATCH_SCHEMA,
            partial(map, _evaluate_candidate),
        )
        match_dfs.append(
            materialize(
                evaluated_pairs.filter(F.size("shared") > 0)
                .groupBy(*PAGE_KEY_COLUMNS, "side")
                .agg(F.min(match_struct).alias("hit"))
            )
        )
        pending = pending.join(match_dfs[-1], [*PAGE_KEY_COLUMNS, "side"], "anti")
        n_searched = window_end


def _compare_with_adjacent(
    page: dict, *adjacent: dict | None
) -> tuple[str | None, list[int], bool, bool]:
    """Return `(partner_url, shared, starts_run, searches)`, with a partner only if the adjacent pages determine one."""
    same_host_neighbors = [
        other if other and other["host"] == page["host"] else None for other in adjacent
    ]
    if not any(same_host_neighbors) or not any(page["sizes"]):
        return None, [], True, False
    in_same_run = [
        other is not None and _are_mutual_duplicates(page, other)
        for other in same_host_neighbors
    ]
    nearest = max(
        filter(None, same_host_neighbors),
        key=lambda other: _common_path_prefix_length(page["path"], other),
    )
    if not any(in_same_run) and (
        shared_indices := _find_template_line_indices(page, nearest)
    ):
        return nearest["url"], shared_indices, True, False
    return None, [], not in_same_run[0], True


def _evaluate_candidate(
    page: dict, other: dict, run_path: str
) -> tuple[list[int], int]:
    return _find_template_line_indices(page, other), _common_path_prefix_length(
        run_path, other
    )


def _common_path_prefix_length(path: str, other: dict) -> int:
    return len(commonprefix([path, other["path"]]))


def _find_template_line_indices(page: dict, other: dict) -> list[int]:
    """Return the indices of the lines shared with `other`, or an empty list if `page` is a duplicate of it."""
    shared_indices = find_lcs_indices(page["lines"], other["lines"])
    return [] if _is_duplicate(page, other, shared_indices) else shared_indices


def _are_mutual_duplicates(page: dict, other: dict) -> bool:
    ordered_pairs = ((page, other), (other, page))
    return all(
        any(a["sizes"])
        and _is_duplicate(a, b, find_lcs_indices(a["lines"], b["lines"]))
        for a, b in ordered_pairs
    )


def _is_duplicate(page: dict, other: dict, shared_indices: list[int]) -> bool:
    shared_size = sum(page["sizes"][i] for i in shared_indices)
    has_same_path_or_title = page["path"] == other["path"] or (
        page["title"] and page["title"] == other["title"]
    )
    return shared_size >= (DUPLICATE_THRESHOLD if has_same_path_or_title else 1) * sum(
        page["sizes"]
    )
