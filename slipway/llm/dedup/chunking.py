"""Content-defined chunking of text using only built-in Spark functions.

Text is first split into clauses, and each clause's hash determines whether it starts a new chunk. An edit
therefore changes only nearby chunks and leaves the others intact, even if their offsets shift.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

# A clause ends at a full stop or newline after 32 code points, also at a space after 192, and always at 256.
_CLAUSE_PATTERN = r"(?s).{1,32}+[^.\n。]{0,160}+[^.\n。 ]{0,63}+.?"
_MIN_CLAUSE_LENGTH = 32


@dataclass(frozen=True)
class ChunkingStrategy:
    """Chunking and hashing settings. Neither affects which texts are considered equal.

    Attributes:
        mean_bytes: The mean distance between chunk boundaries. A boundary is forced if the content yields none.
        hash_bits: The chunk hash width, up to 64. Fewer bits mean more collisions to resolve.
    """

    mean_bytes: int = 2_048
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if self.mean_bytes < _MIN_CLAUSE_LENGTH or not 1 <= self.hash_bits <= 64:
            raise ValueError(
                f"Chunks need a mean of {_MIN_CLAUSE_LENGTH} bytes or more, and 1 to 64 hash bits."
            )

    def chunks(self, text: Column) -> Column:
        """Split the text into an array of chunks that concatenate to the original. Empty text has no chunks."""
        return _let(
            regexp_extract_all(text, lit(_CLAUSE_PATTERN), 0),
            lambda clauses: _let(
                self._cuts(clauses),
                lambda boundaries: self._between(clauses, boundaries),
            ),
        )

    def hash(self, chunk: Column) -> Column:
        """Return the hash that forms the first part of a chunk's identifier."""
        return shiftright(xxhash64(chunk), 64 - self.hash_bits)

    def _cuts(self, clauses: Column) -> Column:
        """Return the indices of clauses that start a chunk, selected with probability proportional to byte size."""

        def get_boundary_index(clause: Column, index: Column) -> Column:
            is_boundary = pmod(xxhash64(clause), self.mean_bytes) < octet_length(clause)
            return when((index == 0) | is_boundary, index)

        return array_compact(transform(clauses, get_boundary_index))

    def _between(self, clauses: Column, boundaries: Column) -> Column:
        max_clauses = lit(2 * self.mean_bytes // _MIN_CLAUSE_LENGTH)

        def build_chunks(boundary: Column, index: Column) -> Column:
            end = coalesce(get(boundaries, index + 1), size(clauses))
            return transform(
                sequence(boundary, end - 1, max_clauses),
                lambda start: array_join(
                    F.slice(clauses, start + 1, least(max_clauses, end - start)), ""
                ),
            )

        return flatten(transform(boundaries, build_chunks))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]
