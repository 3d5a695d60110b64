"""Schema-on-read over JSON text.

Each resource is parsed once with ``from_json`` against a partial schema whose
leaves are strings, which renders values the way a JSON path read does:
strings unquoted, booleans as ``true``/``false``, numbers in Java's shortest
double text (``72.50`` gives ``72.5``, ``25200000.0`` gives ``2.52E7``),
objects and arrays as JSON text. A missing, null or wrong-shaped path yields
NULL while its siblings survive.

Arrays are parsed as ``array<string>`` and only element 0 is parsed further,
so an ill-typed later element cannot null the element that is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEAF = "leaf"


def _insert(tree: dict, path: tuple) -> None:
    node = tree
    for i, step in enumerate(path):
        last = i == len(path) - 1
        if last:
            node.setdefault(step, _LEAF)
        else:
            child = node.get(step)
            if not isinstance(child, dict):
                child = {}
                node[step] = child
            node = child


def _ddl(tree: dict) -> str:
    """DDL of the struct described by ``tree``; arrays stay JSON text."""
    parts = []
    for name, child in tree.items():
        if isinstance(name, int):
            continue
        if child == _LEAF:
            kind = "string"
        elif 0 in child:
            kind = "array<string>"
        else:
            kind = f"struct<{_ddl(child)}>"
        parts.append(f"`{name}`: {kind}")
    return ", ".join(parts)


def _element_ddl(tree: dict) -> str | None:
    """DDL for element 0 of an array node; None when the element is a leaf."""
    element = tree[0]
    return None if element == _LEAF else f"struct<{_ddl(element)}>"


def json_paths(text: Column, paths: dict[str, tuple]) -> dict[str, Column]:
    """Extract several JSON paths from ``text`` with one top-level parse.

    ``paths`` maps an output name to a path of object keys and the index 0.
    Returns output name -> string Column.
    """
    tree: dict = {}
    for path in paths.values():
        _insert(tree, path)
    parsed = F.from_json(text, f"struct<{_ddl(tree)}>")

    def walk(col: Column, node, path: tuple) -> Column:
        if not path:
            return col
        step, rest = path[0], path[1:]
        if isinstance(step, int):
            element = F.get(col, 0)
            ddl = _element_ddl(node)
            if ddl is None:
                return element
            return walk(F.from_json(element, ddl), node[0], rest)
        child = node[step]
        return walk(col.getField(step), child, rest)

    return {name: walk(parsed, tree, path) for name, path in paths.items()}


def parse_json_columns(
    df: DataFrame, text: str, paths: dict[str, tuple], keep: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse ``text`` once per row and return the frame with the parsed
    documents plus an expression per path.

    Catalyst prunes a ``from_json`` schema to the one field each expression
    reads, which would parse a document once per extracted field. The parsed
    document is therefore produced by a generator (``inline`` of a
    one-element array), which the optimizer neither inlines nor prunes per
    field; element 0 of every array of objects is parsed the same way, one
    level at a time. Only ``keep`` columns of ``df`` are carried along.
    """
    tree: dict = {}
    for path in paths.values():
        _insert(tree, path)
    root = "_json0"
    out = df.select(
        *keep,
        F.inline(F.array(F.struct(F.from_json(F.col(text), f"struct<{_ddl(tree)}>").alias(root)))),
    )
    elements: dict[tuple, str] = {}
    frontier = [((), tree, F.col(root))]
    while frontier:
        parsed: list[Column] = []
        following = []

        def visit(node: dict, col: Column, prefix: tuple) -> None:
            for key, child in node.items():
                if child == _LEAF or isinstance(key, int):
                    continue
                if 0 in child:
                    element = child[0]
                    if element != _LEAF:
                        name = f"_json{len(elements) + 1}"
                        elements[prefix + (key, 0)] = name
                        parsed.append(
                            F.from_json(F.get(col.getField(key), 0), f"struct<{_ddl(element)}>").alias(name)
                        )
                        following.append((prefix + (key, 0), element, F.col(name)))
                else:
                    visit(child, col.getField(key), prefix + (key,))

        for prefix, node, col in frontier:
            visit(node, col, prefix)
        if parsed:
            out = out.select("*", F.inline(F.array(F.struct(*parsed))))
        frontier = following

    def extract(path: tuple) -> Column:
        col, prefix = F.col(root), ()
        for step in path:
            if isinstance(step, int):
                prefix = prefix + (0,)
                col = F.col(elements[prefix]) if prefix in elements else F.get(col, 0)
            else:
                prefix = prefix + (step,)
                col = col.getField(step)
        return col

    return out, {name: extract(path) for name, path in paths.items()}


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is syntactically valid JSON, NULL when it is NULL.

    The parser stops where a document ends. As the first of two elements of an
    array, a valid text leaves exactly the second one after it, so anything
    that follows the document shows.
    """
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when(text.isNotNull(), F.coalesce(elements == 2, F.lit(False)))


def json_field_map(text: Column) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``.

    Nested objects and arrays stay JSON text; NULL when ``text`` is not an
    object.
    """
    return F.from_json(text, "map<string,string>")
