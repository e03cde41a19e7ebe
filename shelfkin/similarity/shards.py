"""Per-shard ranking of candidates from shared vote lists, either exact or approximate with a recall check."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfkin.similarity import parcels
from shelfkin.similarity.kernels import flatten, concat_ranges, rebatch_by_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOTES_PER_BATCH = 1 << 17
# Slack is an upper bound on a vector's residual norm (its part outside the baskets), in units of 1 / SLACK_STEPS.
SLACK_STEPS = 32

RankFn = Callable[..., Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ShortlistConfig:
    """Settings for approximate ranking: shortlist from the top fraction of each long vote list, then rescore exactly.

    `shortlist` is the number of candidates per query. A shard uses the smallest fraction in `shares` that achieves
    `min_recall` on `n_probes` sampled queries, measured on the exact entries that score at least `strong_score`.
    It falls back to exact search if no fraction does, or if none saves a quarter of the work.
    """

    strong_score: float
    shortlist: int
    shares: tuple[float, ...] = (1 / 16, 1 / 8, 1 / 4)
    short_ballot: int = 64
    min_recall: float = 0.94
    n_probes: int = 48


@dataclass(frozen=True)
class _Shard:
    """The vote lists of one shard, and the references to them from its queries.

    Per reference, sorted by query id: `owners` (query id), `factors` (score multiplier) and `ballots` (list index).
    `lengths`, `rec_ids` and `scores` store the flattened vote lists.

    `slacks` has an `(id, slack)` row, sorted by id, for each vector that may have a non-zero residual norm.
    """

    owners: np.ndarray
    factors: np.ndarray
    ballots: np.ndarray
    lengths: np.ndarray
    rec_ids: np.ndarray
    scores: np.ndarray
    slacks: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Shard":
        """Build a shard from its basket payloads and shared vote lists."""
        parts = [cls._of_baskets(*columns) for columns in parcels.decode_payloads(rows)]
        parts.append(cls._of_shared(rows.filter(rows["planes"].is_null())))
        offsets = np.cumsum([0, *[len(part.lengths) for part in parts]])
        parts = [
            vars(replace(part, ballots=part.ballots + offset))
            for part, offset in zip(parts, offsets)
        ]
        merged = {
            name: np.concatenate([part.pop(name) for part in parts])
            for name in list(parts[0])
        }
        order = merged["owners"].argsort(kind="stable")
        slacks = merged["slacks"]
        merged["slacks"] = slacks[np.unique(slacks[:, 0], return_index=True)[1]]
        return cls(
            **merged
            | {name: merged[name][order] for name in ("owners", "factors", "ballots")}
        )

    @classmethod
    def _of_baskets(cls, *columns: np.ndarray) -> "_Shard":
        (
            lengths,
            index_deltas,
            id_deltas,
            dictionary,
            codes,
            squares,
            residual_bits,
            excluded,
            slacks,
        ) = columns
        baskets = np.repeat(np.arange(len(lengths)), lengths)
        query_indices = index_deltas.cumsum()
        prefix_sums = id_deltas.cumsum()
        ids = (
            prefix_sums - np.append(0, prefix_sums)[lengths.cumsum() - lengths][baskets]
        )
        weights = parcels.dictionary_decode(dictionary, codes) / parcels.decode_norms(
            squares, residual_bits
        )
        is_candidate = excluded == 0
        lengths = np.bincount(baskets[is_candidate], minlength=len(lengths))
        slacks = np.column_stack([ids[slacks > 0], slacks[slacks > 0]])
        return cls(
            ids[query_indices],
            weights[query_indices],
            baskets[query_indices],
            lengths,
            ids[is_candidate],
            weights[is_candidate],
            slacks,
        )

    @classmethod
    def _of_shared(cls, shared_lists: pa.Table) -> "_Shard":
        n_queries, queries = flatten(shared_lists["owners"])
        (lengths, rec_ids), (_, scores) = flatten(shared_lists["rec_ids"]), flatten(
            shared_lists["scores"]
        )
        ids, factors = (field.to_numpy() for field in queries.flatten())
        list_indices = np.repeat(np.arange(len(n_queries)), n_queries)
        candidate_ids = rec_ids.unique().to_numpy()
        # Shared vote lists do not include their candidates' slack, so assume the maximum.
        slacks = np.column_stack(
            [candidate_ids, np.full(len(candidate_ids), SLACK_STEPS + 1)]
        )
        return cls(
            ids,
            factors,
            list_indices,
            lengths,
            rec_ids.to_numpy(),
            scores.to_numpy(),
            slacks,
        )

    def slack_of(self, ids: np.ndarray) -> np.ndarray:
        known_ids, quantized_slacks = self.slacks.T
        if not len(known_ids):
            return np.zeros(len(ids))
        positions = known_ids.searchsorted(ids).clip(max=len(known_ids) - 1)
        return np.where(
            known_ids[positions] == ids, quantized_slacks[positions] / SLACK_STEPS, 0
        )

    @property
    def n_votes(self) -> int:
        return int(self.lengths[self.ballots].sum())

    def copies(self) -> Iterator[pa.RecordBatch]:
        """Yield one vote list per reference, sorted by query id, in cache-sized batches."""
        offsets = pa.array(np.append(0, self.lengths.cumsum()), pa.int32())
        rec_ids, scores = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.rec_ids, self.scores)
        )
        batch_numbers = self.lengths[self.ballots].cumsum() // VOTES_PER_BATCH
        for ref_indices in np.split(
            np.arange(len(self.owners)), np.flatnonzero(np.diff(batch_numbers)) + 1
        ):
            list_indices = pa.array(self.ballots[ref_indices])
            columns = [
                self.owners[ref_indices],
                self.factors[ref_indices],
                rec_ids.take(list_indices),
                scores.take(list_indices),
            ]
            yield pa.record_batch(columns, ["id", "factor", "rec_ids", "scores"])

    def owned_by(self, query_ids: np.ndarray) -> "_Shard":
        mask = np.isin(self.owners, query_ids)
        return replace(
            self,
            owners=self.owners[mask],
            factors=self.factors[mask],
            ballots=self.ballots[mask],
        )

    def strongest(self, fraction: float, min_length: int) -> "_Shard":
        lengths = np.minimum(
            self.lengths, np.maximum((self.lengths * fraction).astype(int), min_length)
        )
        order = np.lexsort(
            (self.rec_ids, -np.abs(self.scores), self._ballot_of_entries())
        )
        top_indices = order[
            concat_ranges(self.lengths.cumsum() - self.lengths, lengths)
        ]
        return replace(
            self,
            lengths=lengths,
            rec_ids=self.rec_ids[top_indices],
            scores=self.scores[top_indices],
        )

    def narrowed_to(self, shortlists: pa.Table) -> "_Shard":
        """Give each reference its own vote list, filtered to the candidates in its query's shortlist."""
        sizes, shortlisted_ids = flatten(shortlists["rec_ids"])
        shortlist_rows = shortlists["id"].to_numpy().searchsorted(self.owners)
        ref_indices = np.repeat(np.arange(len(self.owners)), sizes[shortlist_rows])
        distinct_ids, codes = np.unique(self.rec_ids, return_inverse=True)
        candidates = distinct_ids.searchsorted(shortlisted_ids.to_numpy())[
            concat_ranges(
                (sizes.cumsum() - sizes)[shortlist_rows], sizes[shortlist_rows]
            )
        ]
        keys, entries = np.unique(
            self._ballot_of_entries() * len(distinct_ids) + codes, return_index=True
        )
        lookup_keys = self.ballots[ref_indices] * len(distinct_ids) + candidates
        positions = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
        is_match = keys[positions] == lookup_keys
        lengths = np.bincount(ref_indices[is_match], minlength=len(self.owners))
        entries = entries[positions[is_match]]
        list_indices = np.arange(len(self.owners))
        return replace(
            self,
            ballots=list_indices,
            lengths=lengths,
            rec_ids=self.rec_ids[entries],
            scores=self.scores[entries],
        )

    def _ballot_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def deal_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each basket once per target shard in `homes`. Entries with a negative shard are not used as queries."""
    for table in parcels.buffer_batches(batches):
        lengths = flatten(table["ids"])[0]
        ids, values, norms, is_candidate, slacks, target_shards = (
            flatten(table[name])[1].to_numpy(zero_copy_only=False)
            for name in ("ids", "values", "norms", "offered", "slacks", "homes")
        )
        starts = lengths.cumsum() - lengths
        baskets = np.repeat(np.arange(len(lengths)), lengths)
        id_deltas, (squares, residual_bits) = np.diff(
            ids, prepend=0
        ), parcels.encode_norms(norms)
        id_deltas[starts] = ids[starts]
        for shard, query_indices in parcels.group_indices_by_key(target_shards):
            if shard >= 0:
                shard_baskets = np.unique(baskets[query_indices])
                entries = concat_ranges(starts[shard_baskets], lengths[shard_baskets])
                index_deltas = np.diff(
                    np.flatnonzero(target_shards[entries] == shard), prepend=0
                )
                weights = (
                    *parcels.dictionary_encode(values[entries]),
                    squares[entries],
                    residual_bits[entries],
                )
                yield parcels.encode_payload(
                    shard,
                    lengths[shard_baskets],
                    index_deltas,
                    id_deltas[entries],
                    *weights,
                    ~is_candidate[entries],
                    slacks[entries],
                )


def rank_shards(
    batches: Iterator[pa.RecordBatch],
    rank: RankFn,
    shortcut: ShortlistConfig | None,
    contenders: RankFn | None = None,
) -> Iterator[pa.RecordBatch]:
    """Expand each shard's shared vote lists and apply `rank` to them. The input must be sorted by shard.

    If `contenders` is given, it is applied instead to queries with non-zero slack, whose rows get `is_final` = False.
    """

    def rank_shard(shard: _Shard) -> Iterator[pa.RecordBatch]:
        proposals = (
            shortcut
            and len(shard.owners)
            and _select_proposals_by_recall(shard, rank, shortcut)
        )
        return (
            _rank_shortlists(shard, proposals, rank, shortcut)
            if proposals
            else rank(shard.copies())
        )

    for shard in map(_Shard.of, rebatch_by_key(batches, "shard")):
        if contenders is None:
            yield from rank_shard(shard)
            continue
        has_slack = shard.slack_of(shard.owners) > 0
        final_shard, partial_shard = (
            shard.owned_by(shard.owners[mask]) for mask in (~has_slack, has_slack)
        )
        yield from (_with_final_flag(lists, True) for lists in rank_shard(final_shard))
        yield from (
            _with_final_flag(lists, False)
            for lists in contenders(partial_shard.copies(), shard.slack_of)
        )


def _with_final_flag(lists: pa.RecordBatch, is_final: bool) -> pa.RecordBatch:
    if "n_votes" not in lists.column_names:
        lists = lists.append_column(
            "n_votes", pa.nulls(len(lists), pa.list_(pa.int64()))
        )
    return lists.append_column("is_final", pa.repeat(is_final, len(lists)))


def _select_proposals_by_recall(
    shard: _Shard, rank: RankFn, shortcut: ShortlistConfig
) -> _Shard | None:
    query_ids = np.unique(shard.owners)
    sample_ids = query_ids[:: max(len(query_ids) // shortcut.n_probes, 1)]
    exact_scores = None
    for fraction in shortcut.shares:
        proposals = shard.strongest(fraction, shortcut.short_ballot)
        sample_shard = shard.owned_by(sample_ids)
        if (
            proposals.n_votes
            + sample_shard.n_votes
            + shortcut.shortlist * len(shard.owners)
            > 0.75 * shard.n_votes
        ):
            break
        exact_scores = exact_scores or _extract_scores(rank(sample_shard.copies()))
        approx_scores = _extract_scores(
            _rank_shortlists(
                sample_shard, proposals.owned_by(sample_ids), rank, shortcut
            )
        )
        if (
            _recall(approx_scores, exact_scores, shortcut.strong_score)
            >= shortcut.min_recall
        ):
            return proposals
    return None


def _rank_shortlists(
    shard: _Shard, proposals: _Shard, rank: RankFn, shortcut: ShortlistConfig
) -> Iterator[pa.RecordBatch]:
    shortlists = pa.Table.from_batches(rank(proposals.copies(), k=shortcut.shortlist))
    return rank(shard.narrowed_to(shortlists).copies())


def _extract_scores(lists: Iterator[pa.RecordBatch]) -> list[list[float]]:
    return [scores for batch in lists for scores in batch["scores"].to_pylist()]


def _recall(
    approx: list[list[float]], exact: list[list[float]], min_score: float
) -> float:
    """Return the recall of exact entries that score at least `min_score`. Equally good substitutes count as hits.

    Returns 0 if there are no such entries, since recall cannot be verified.
    """
    n_hits = n_relevant = 0
    for approx_scores, exact_scores in zip(approx, exact):
        if relevant := [score for score in exact_scores if score >= min_score]:
            n_hits += min(
                sum(score >= relevant[-1] for score in approx_scores), len(relevant)
            )
            n_relevant += len(relevant)
    return n_hits / max(n_relevant, 1)
