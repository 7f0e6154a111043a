"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions only.

A hash is rolled over every ``k`` consecutive tokens, and of every ``window`` consecutive hashes the
least is kept with its position. That choice depends on the window alone, so two texts that share a
passage of ``window + k - 1`` tokens are sure to share a print inside it, and a passage of fewer than
``k`` tokens gives none. Each text is fingerprinted where it lies, in time linear in its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.operators.tables import with_materialized_column

# Thai, Lao, Chinese and Japanese, which are written without blanks.
UNSPACED_SCRIPTS_PATTERN = r"[\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]"
CHARACTER_PATTERN = r"\S"

HASH_BITS = 64
# All the bits that a position in an array can have.
POSITION_MASK = 2**31 - 1
# Appending copies an array, so the hash is rolled in runs of this many steps.
RUN_STEPS = 8


@dataclass(frozen=True)
class WinnowingScheme:
    """The tokens of a k-gram, and the k-grams of a window.

    Tokens are runs of anything but ASCII white space, but a character that matches ``alone`` is one
    by itself. With `CHARACTERS`, that is every one.
    """

    k: int = 5
    window: int = 8
    alone: str = UNSPACED_SCRIPTS_PATTERN

    def __post_init__(self):
        if not 0 < self.k < HASH_BITS or self.window < 1:
            raise ValueError(
                f"A k-gram needs 1 to {HASH_BITS - 1} tokens, and a window needs a k-gram."
            )

    @property
    def guarantee(self) -> int:
        """The tokens of the shortest shared passage that cannot be missed."""
        return self.window + self.k - 1


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scheme: WinnowingScheme = WinnowingScheme(),
) -> DataFrame:
    """Add or replace ``name``: the prints of ``text`` in order, each a ``position`` and a ``hash``.

    A position is that of the k-gram's first token, from 0. Letter case and the kind and amount of
    white space make no difference. Of equal hashes in a window, the rightmost is chosen.

    A null or blank text has no prints. A text of fewer than ``k`` tokens is one k-gram, and one of
    fewer k-grams than a window is one window. Texts of any length are read whole. Equal texts and
    repeated rows get equal fingerprints. Other columns, null or not, pass through whatever their
    names, and no rows give no rows.
    """
    # Splitting is many times faster than extracting the matches of a pattern.
    spaced = regexp_replace(lower(coalesce(text, lit(""))), scheme.alone, " $0 ")
    tokens = array_remove(split(spaced, r"\s+"), "")
    rows = with_materialized_column(
        docs, name, transform(tokens, lambda token: xxhash64(token))
    )
    rows = with_materialized_column(rows, name, _rolling_hashes(col(name), scheme.k))
    return with_materialized_column(rows, name, _winnow(col(name), scheme.window))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes. It is 1 if both are empty."""
    both, either = (
        size(combine(one["hash"], other["hash"]))
        for combine in (array_intersect, array_union)
    )
    return coalesce(try_divide(both, either), lit(1.0))


def shared_hashes(one: Column, other: Column) -> Column:
    """Each ``hash`` of both fingerprints, with all its ``positions`` in one and ``other_positions`` in the other.

    They come in the order of the first text. The prints are sorted together once, so long texts cost
    no more than that, however much they share. A null fingerprint gives null.
    """

    def marked(prints: Column, is_other: bool) -> Column:
        side = lit(is_other).alias("is_other")
        return transform(
            prints,
            lambda each: struct(
                each.hash.alias("hash"), side, each.position.alias("at")
            ),
        )

    def locate(run: Column) -> Column:
        here = F.filter(run, lambda each: ~each.is_other)
        there = F.filter(run, lambda each: each.is_other)
        return struct(
            here.at.alias("positions"),
            there.at.alias("other_positions"),
            run[0].hash.alias("hash"),
        )

    def hash_first(match: Column) -> Column:
        return struct(
            *(
                match[name].alias(name)
                for name in ("hash", "positions", "other_positions")
            )
        )

    runs = _runs(sort_array(concat(marked(one, False), marked(other, True))), "hash")
    in_both = F.filter(
        runs, lambda run: run[0].is_other != element_at(run, -1).is_other
    )
    return transform(sort_array(transform(in_both, locate)), hash_first)


def shared_spans(
    one: Column, other: Column, scheme: WinnowingScheme = WinnowingScheme()
) -> Column:
    """Where one text has passages of the other: the ``start``, ``end`` and ``n_prints`` of each run of shared prints.

    Spans are in tokens of the first text, end excluded. A shared passage of the guaranteed length or
    more lies in one span, but for fewer than ``window`` tokens at either end. An edit that changes no
    print does not part a span. A text of fewer than ``k`` tokens counts as that long. An empty
    fingerprint gives no span, and a null one null.
    """

    def marked(positions: Column, is_shared: bool) -> Column:
        return transform(
            positions,
            lambda at: struct(at.alias("at"), lit(is_shared).alias("is_shared")),
        )

    def span(run: Column) -> Column:
        end = element_at(run, -1).at + scheme.k
        return struct(
            run[0].at.alias("start"), end.alias("end"), size(run).alias("n_prints")
        )

    def in_order(shared: Column) -> Column:
        return sort_array(
            concat(
                marked(shared, True),
                marked(array_except(one["position"], shared), False),
            )
        )

    prints = transform(
        array(flatten(shared_hashes(one, other)["positions"])), in_order
    )[0]
    return transform(
        F.filter(_runs(prints, "is_shared"), lambda run: run[0].is_shared), span
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as ``position:hash`` pairs between blanks, with the hashes in hexadecimal."""
    pairs = transform(
        fingerprint, lambda each: concat_ws(":", each["position"], F.hex(each["hash"]))
    )
    return array_join(pairs, " ")


def _runs(structs: Column, field: str) -> Column:
    """The runs of neighbours that are equal in ``field``. ``structs`` is evaluated once."""

    def cut(own: Column) -> Column:
        def edges(step: int) -> Column:
            places = transform(own, lambda _, place: place)
            return F.filter(
                places,
                lambda place: ~get(own, place + step)[field].eqNullSafe(
                    own[place][field]
                ),
            )

        def run(first: Column, last: Column) -> Column:
            return transform(sequence(first, last), lambda place: own[place])

        return zip_with(edges(-1), edges(1), run)

    return transform(array(structs), cut)[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, HASH_BITS - bits))
        if bits
        else value
    )


def _rolling_hashes(tokens: Column, k: int) -> Column:
    """The cyclic polynomial of each k-gram. A step rotates the last one, takes a token out and puts one in."""
    last = greatest(size(tokens) - k, lit(0))

    def roll(so_far: Column, leaving: Column) -> Column:
        without_first = _rotate_left(element_at(so_far, -1), 1).bitwiseXOR(
            _rotate_left(tokens[leaving], k)
        )
        return array_append(so_far, without_first.bitwiseXOR(tokens[leaving + k]))

    def run_from(start: Column) -> Column:
        terms = (
            _rotate_left(coalesce(get(tokens, start + place), lit(0)), k - 1 - place)
            for place in range(k)
        )
        first = array(reduce(lambda total, term: total.bitwiseXOR(term), terms))
        steps = sequence(start, F.least(start + RUN_STEPS, last) - 1)
        return when(start < last, aggregate(steps, first, roll)).otherwise(first)

    runs = transform(sequence(lit(0), last, lit(RUN_STEPS + 1)), run_from)
    return when(size(tokens) > 0, flatten(runs)).otherwise(tokens)


def _winnow(hashes: Column, window: int) -> Column:
    """The rightmost least hash of every window, once.

    Hashes are ranked by their leading 33 bits. The others give way to the position, counted down, so
    that a plain minimum breaks ties to the right. Each step joins two windows into one up to twice as wide.
    """
    least = transform(
        hashes, lambda value, position: value.bitwiseOR(POSITION_MASK) - position
    )
    width = 1
    while width < window:
        shift = min(width, window - width)
        least = _min_with_shifted(least, shift)
        width = width + shift

    def as_print(rank: Column) -> Column:
        position = bitwise_not(rank).bitwiseAND(POSITION_MASK).cast("int")
        return struct(position.alias("position"), hashes[position].alias("hash"))

    whole_windows = F.slice(least, 1, greatest(size(hashes) - window + 1, lit(1)))
    return transform(array_distinct(whole_windows), as_print)


def _min_with_shifted(values: Column, shift: int) -> Column:
    """The lesser of each element and the one ``shift`` places on, if any. ``values`` is evaluated once."""

    def compare(own: Column) -> Column:
        return zip_with(
            own,
            F.slice(own, shift + 1, size(own)),
            lambda here, later: F.least(here, later),
        )

    return transform(array(values), compare)[0]
