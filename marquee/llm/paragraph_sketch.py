"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs: each
paragraph's digest is added (by exclusive or) to one cell in each of three tables.
Subtracting another version's cells leaves only the paragraphs that differ. Part
of a digest is a check on the rest, so a cell that holds a single one is
recognised and names it; taking that one out of its other cells frees more, until
all are recovered. If too many differ, the attempt fails and is repeated with a
larger sketch: the digests are dealt into parts with cells of their own, and what
still fails is dealt into ever more parts.

All of it is column expressions over arrays of digests, within one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph ends at a line break, or behind the first sentence end after this many characters.
LONG = 160
#: The lowest bits of a digest are the check.
CHECK = (1 << 20) - 1
#: A sketch has three tables of eight cells.
TABLES, WIDTH = 3, 8
#: Digests of both versions in one part of a larger sketch, on average and at most.
PART = 8
#: Rounds of recovering digests before an attempt counts as failed.
ROUNDS = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _checked(value: Column) -> Column:
    """``value`` with its lowest bits replaced by a check on the others."""
    rest = value.bitwiseAND(F.lit(~CHECK))
    return rest.bitwiseOR(F.xxhash64(rest).bitwiseAND(F.lit(CHECK)))


def paragraph_digests(text: Column, long: int = LONG) -> Column:
    """64-bit digests of the distinct paragraphs of a text, ascending; NULL and empty texts have none."""
    pattern = rf"[^\n]{{{long}}}[^\n]*?[.!?](?=\x20)|[^\n]+"
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(F.transform(parts, lambda p: F.xxhash64(p)), _checked)))


def _placed(keys: Column, seed: Column) -> Column:
    """Digests, each with a bit set for its cell in every table."""

    def place(key: Column) -> Column:
        slots = F.xxhash64(key, seed)
        bits = [F.call_function("shiftleft", F.lit(1 << WIDTH * t), F.shiftright(slots, 3 * t).bitwiseAND(F.lit(WIDTH - 1)).cast("int")) for t in range(TABLES)]
        return F.struct(key.alias("key"), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("cells"))

    return F.transform(keys, place)


def _toggled(cells: Column, keys: Column, seed: Column) -> Column:
    """The cells with digests added, or taken out again."""
    return _let(_placed(keys, seed), lambda placed: F.transform(cells, lambda c, i: F.aggregate(
        placed, c, lambda sum_, p: F.when(F.getbit(p["cells"], i) == 1, sum_.bitwiseXOR(p["key"])).otherwise(sum_))))


def sketch(keys: Column, seed: Column | None = None) -> Column:
    """The cells of an array of distinct digests. Another ``seed`` spreads them otherwise."""
    return _toggled(F.array_repeat(F.lit(0).cast("long"), TABLES * WIDTH), keys, F.lit(0) if seed is None else seed)


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def _recovered(cells: Column, seed: Column) -> Column:
    """All digests in a difference; NULL if they can't be told apart."""

    def step(state: Column, _round: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (c == _checked(c))))
        return _let(alone, lambda found: F.when(F.size(found) == 0, state).otherwise(
            F.struct(_toggled(state["cells"], found, seed).alias("cells"), F.concat(state["found"], found).alias("found"))))

    start = F.struct(cells.alias("cells"), F.slice(cells, 1, 0).alias("found"))
    done = lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, done)


def _below(keys: Column, part: Column, parts: Column) -> Column:
    """How many of the ascending digests lie below a part of their range, by bisection."""
    bound = (part / parts * 2.0**64 - 2.0**63).cast("long")
    start = F.struct(F.lit(0).alias("low"), F.size(keys).alias("high"))

    def halve(s: Column, _step: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2).cast("int")
        return F.when(s["low"] >= s["high"], s).when(
            F.get(keys, middle) < bound, F.struct((middle + 1).alias("low"), s["high"].alias("high"))).otherwise(F.struct(s["low"].alias("low"), middle.alias("high")))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(keys) + 1)).cast("int"))
    return F.when(part == parts, F.size(keys)).otherwise(F.aggregate(steps, start, halve, lambda s: s["low"]))


def _larger(a: Column, b: Column) -> Column:
    """The differing digests, by sketches with room for all digests of both sides."""

    def cut(keys: Column, i: Column, parts: Column) -> Column:
        return _let(_below(keys, i, parts), lambda low: F.slice(keys, low + 1, _below(keys, i + 1, parts) - low))

    def attempt(a: Column, b: Column, turn: Column) -> Column:
        return _recovered(_subtract(sketch(a, turn), sketch(b, turn)), turn)

    def again(ab: Column, turn: Column) -> Column:
        """Dealt into 2, 4, 8, ... parts by turn; NULL if one of them fails."""
        parts = F.call_function("shiftleft", F.lit(1), turn)
        mine = lambda keys, i: F.filter(keys, lambda k: F.pmod(F.xxhash64(k, -turn), parts) == i)
        return F.flatten(F.transform(F.sequence(F.lit(0), parts - 1), lambda i: attempt(mine(ab["a"], i), mine(ab["b"], i), turn)))

    def of_part(i: Column, parts: Column) -> Column:
        return _let(F.struct(cut(a, i, parts).alias("a"), cut(b, i, parts).alias("b")), lambda ab: F.coalesce(
            attempt(ab["a"], ab["b"], F.lit(-1)),
            F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(None).cast("array<long>"), lambda done, turn: F.coalesce(done, again(ab, turn)))))

    parts = F.ceil((F.size(a) + F.size(b)) / PART).cast("int")
    return _let(parts, lambda n: F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: of_part(i, n))))


def differing(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests that only one of two texts has. The fingerprints tell; the texts'
    digests are used again only where too many differ for them."""
    hopeless = F.abs(F.size(a) - F.size(b)) > TABLES * WIDTH
    return F.coalesce(F.when(~hopeless, _recovered(_subtract(sketch_a, sketch_b), F.lit(0))), _larger(a, b))


def likeness(a: Column, b: Column, differ: Column) -> Column:
    """The share of both texts' distinct paragraphs that are common, 0 to 1; 1 for two texts without any."""
    every = F.size(a) + F.size(b)
    return F.when(every == 0, 1.0).otherwise(1 - F.size(differ) / every)


def written(cells: Column) -> Column:
    """A fingerprint as text: its cells in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.hex(c)), ".")
