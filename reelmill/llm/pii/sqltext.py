"""Helpers for building SQL expressions over arrays within a single row."""

from collections.abc import Callable

# Cumulative values are computed in blocks of this size to avoid copying a long array once per element.
_BLOCK_SIZE = 64


def raw_string_literal(text: str) -> str:
    """Quote ``text`` as a raw SQL string, so backslashes in a regex need no escaping."""
    return " || chr(39) || ".join(f"r'{part}'" for part in text.split("'")).join("()")


def bind_variable(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def cumulative_aggregate(values: str, combine: Callable[[str, str], str]) -> str:
    """Build SQL for the inclusive running sum or maximum of an array of non-negative integers."""

    def scan_from_zero(array: str) -> str:
        step = combine("element_at(so_far, -1)", "item")
        return f"aggregate({array}, array(0), (so_far, item) -> concat(so_far, array({step})))"

    block_scan = scan_from_zero(
        f"slice(items, number * {_BLOCK_SIZE} + 1, {_BLOCK_SIZE})"
    )
    blocks = f"transform(sequence(0, int(size(items) / {_BLOCK_SIZE})), number -> {block_scan})"
    block_prefixes = scan_from_zero("transform(blocks, block -> element_at(block, -1))")
    adjusted_block = f"transform(slice(block, 2, {_BLOCK_SIZE}), item -> {combine('bases[number]', 'item')})"
    flattened = f"flatten(transform(blocks, (block, number) -> {adjusted_block}))"
    return bind_variable(
        "items",
        values,
        bind_variable(
            "blocks", blocks, bind_variable("bases", block_prefixes, flattened)
        ),
    )
