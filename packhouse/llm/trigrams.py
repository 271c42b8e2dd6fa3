"""A trigram inverted index over texts, with Boolean queries derived from regular expressions.

The index is partitioned by document: each row is a segment with the postings of a few thousand texts. As a result,
posting lists do not grow with the corpus and queries need no shuffle. Trigrams are three UTF-8 bytes with A-Z
lowercased, and texts are keyed by hash. See Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.arrays import from_binary, run_offsets, iter_text_slices, to_lists

SEGMENT_BYTES = 4 << 20

# A subpattern that matches more distinct strings than this is treated as a wildcard.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """An AND or OR of terms, each a trigram or a nested query. An empty AND matches every text."""

    needs_all: bool
    terms: tuple[Query | bytes, ...]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )

    def matches(self) -> Column:
        """Return the keys of a segment's texts that satisfy the query. The query must have at least one term."""
        return F.expr(_postings_sql(self))


MATCH_ALL = Query(True, ())


def _postings_sql(term: Query | bytes) -> str:
    if isinstance(term, bytes):
        return f"coalesce(try_element_at(postings, {int.from_bytes(term)}), array())"
    set_function = "array_intersect" if term.needs_all else "array_union"
    return reduce(
        lambda left, right: f"{set_function}({left}, {right})",
        map(_postings_sql, term.terms),
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return Query(True, tuple(dict.fromkeys(terms)))


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    return (
        MATCH_ALL
        if MATCH_ALL in terms
        else terms[0] if len(terms) == 1 else Query(False, terms)
    )


def _contains_one_of(exact_strings: set[bytes]) -> Query:
    def contains(text: bytes) -> Query:
        return Query(
            True, tuple(text[start : start + 3] for start in range(len(text) - 2))
        )

    return _any_of(map(contains, sorted(exact_strings)))


def _cross_concat(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _alternatives(opcode, value) -> list[list] | None:
    """Expand a parsed regex item into a few alternative item sequences, or return None if that is not possible."""
    if opcode is syntax.BRANCH:
        return value[1]
    if opcode is syntax.SUBPATTERN and not value[1] & syntax.SRE_FLAG_UNICODE:
        return [value[3]]
    if opcode is syntax.ATOMIC_GROUP:
        return [value]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if max_repeats <= 3:
            return [list(body) * count for count in range(min_repeats, max_repeats + 1)]
        return [[*list(body) * min(min_repeats, 3), (syntax.ANY, None)]]
    if opcode is syntax.IN and value[0][0] is not syntax.NEGATE:
        return [[member] for member in value]
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        return [
            [(syntax.LITERAL, code_point)]
            for code_point in range(value[0], value[1] + 1)
        ]
    return None


def _analyze_item(opcode, value) -> tuple[set[bytes] | None, Query]:
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}, MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}, MATCH_ALL
    if (alternatives := _alternatives(opcode, value)) is None:
        return None, MATCH_ALL
    exact_sets, queries = zip(*map(_analyze_sequence, alternatives))
    if (
        None not in exact_sets
        and len(exact_strings := set().union(*exact_sets)) <= _MAX_EXACT_STRINGS
    ):
        return exact_strings, MATCH_ALL
    return None, _any_of(queries)


def _analyze_sequence(items: Iterable) -> tuple[set[bytes] | None, Query]:
    """Return the exact strings that an item sequence matches (None if too many) and a query every match satisfies."""
    required, suffixes, is_exact = [], {b""}, True
    for item in items:
        exact_strings, query = _analyze_item(*item)
        if (extended := _cross_concat(suffixes, exact_strings)) is None:
            required += [_contains_one_of(suffixes), query]
            is_exact = False
        suffixes = extended or exact_strings or {b""}
    return suffixes if is_exact else None, _all_of(
        [*required, _contains_one_of(suffixes)]
    )


def regex_to_query(pattern: str) -> Query:
    """Return a query satisfied by every text that matches under ``re.ASCII``, or ``MATCH_ALL`` if no trigram is required."""
    return _analyze_sequence(syntax.parse(pattern))[1]


def text_key() -> Column:
    """Return a text's index key. On a hash collision, both texts are candidates whenever either one is."""
    return F.xxhash64(F.col("text").cast("string"))


def build_index(docs: DataFrame, include: Collection[bytes] | None = None) -> DataFrame:
    """Build index segments that map trigrams to text keys. If ``include`` is set, index only those trigrams."""
    included_codes = (
        slice(None)
        if include is None
        else [int.from_bytes(trigram) for trigram in include]
    )

    def iter_entries(texts: pa.Array, is_included: np.ndarray) -> Iterator[np.ndarray]:
        text_offset = 0
        for chunk in iter_text_slices(texts):
            data, bounds = from_binary(pc.ascii_lower(chunk))
            data_uint32 = data.astype(np.uint32)
            codes = data_uint32[:-2] << 16 | data_uint32[1:-1] << 8 | data_uint32[2:]
            positions = np.flatnonzero(is_included[codes])
            text_indices = np.searchsorted(bounds, positions, "right") - 1
            yield (
                codes[positions].astype(np.int64) << 32 | text_offset + text_indices
            )[positions + 3 <= bounds[text_indices + 1]]
            text_offset += len(chunk)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_included = np.zeros(1 << 24, bool)
        is_included[included_codes] = True
        for batch in batches:
            keys = batch["key"].to_numpy()
            for texts in iter_text_slices(batch["text"], SEGMENT_BYTES):
                entries = np.sort(
                    np.concatenate(list(iter_entries(texts, is_included)))
                )
                entries = entries[run_offsets(entries)[:-1]]
                posting_bounds = run_offsets(entries >> 32)
                trigrams = (entries[posting_bounds[:-1]] >> 32).astype(np.int32)
                postings = to_lists(keys[entries.astype(np.uint32)], posting_bounds)
                yield pa.record_batch(
                    {
                        "postings": pa.MapArray.from_arrays(
                            [0, len(trigrams)], trigrams, postings
                        )
                    }
                )
                keys = keys[len(texts) :]

    texts_df = docs.select(text_key().alias("key"), F.col("text").cast("string"))
    return texts_df.mapInArrow(build_segments, "postings map<int, array<long>>")
