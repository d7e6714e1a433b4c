"""Column helpers shared by the operators that run on built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\f\r"
WHITE_PATTERN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    The optimizer may copy a named expression into each of its uses, which inside a
    lambda means once per array element; a lambda variable is never copied.
    """
    return F.transform(F.array(value), body)[0]


#: Appending copies an array, so a scan fills blocks of so many values and joins them at the end.
BLOCK = 300


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], value_type: str) -> Column:
    """One value per item, made in order with a state: a struct of ``made`` (the values) and ``last`` (the state).

    ``step`` takes the state and an item and returns the next state and the value.  The time it takes
    grows in proportion to the number of items.
    """

    def one(a: Column, item: Column) -> Column:
        last, value = step(a["last"], item)
        return let(F.struct(last.alias("last"), value.alias("value")), lambda m: F.struct(m["last"].alias("last"), F.array_append(a["made"], m["value"]).alias("made")))

    def over(all_items: Column) -> Column:
        def block(a: Column, i: Column) -> Column:
            first = F.struct(a["last"].alias("last"), F.array().cast(f"array<{value_type}>").alias("made"))
            walked = F.aggregate(F.slice(all_items, i * BLOCK + 1, F.lit(BLOCK)), first, one)
            return let(walked, lambda w: F.struct(w["last"].alias("last"), F.array_append(a["made"], w["made"]).alias("made")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / BLOCK).cast("int"))
        begin = F.struct(start.alias("last"), F.array().cast(f"array<array<{value_type}>>").alias("made"))
        some = F.when(F.size(all_items) > 0, blocks).otherwise(F.array().cast("array<int>"))
        return F.aggregate(some, begin, block, lambda a: F.struct(a["last"].alias("last"), F.flatten(a["made"]).alias("made")))

    return let(items, over)


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null or without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_PATTERN))
