"""Per-document XML walks used inside Arrow-batched tasks.

A document cannot be split, so each one is parsed whole by the task that holds
its row; Spark spreads the documents over tasks.  Parsing uses the standard
library's expat parser with document type declarations refused (no entity
expansion tricks).  Text is modelled as DOM text nodes: a run of character
data between two pieces of markup is one node, and a CDATA section is a node
of its own.  Whitespace-only text nodes are dropped, as a DOM that does not
preserve whitespace drops them.
"""

from __future__ import annotations

import xml.parsers.expat as expat
from decimal import Decimal, InvalidOperation


class RefusedDocumentType(ValueError):
    pass


def _refuse(*_args):
    raise RefusedDocumentType("document type declarations are refused")


def _split(name: str) -> tuple[str, str]:
    """(namespace, local name) of an expat name built with a blank separator."""
    if " " in name:
        ns, local = name.split(" ", 1)
        return ns, local
    return "", name


class _Walk:
    """Element tree summary: elements with parent and text-node span, and text nodes."""

    def __init__(self, content: str):
        self.elements: list[dict] = []
        self.nodes: list[str] = []          # kept text nodes, in document order
        self.node_parent: list[int] = []    # element index owning each kept node
        stack: list[int] = []
        buf: list[str] = []
        state = {"cdata": False}

        def flush(cdata: bool = False):
            if buf:
                text = "".join(buf)
                buf.clear()
                if stack and (cdata or text.strip() != ""):
                    self.nodes.append(text)
                    self.node_parent.append(stack[-1])

        def start(name, attrs):
            flush()
            ns, local = _split(name)
            self.elements.append({"ns": ns, "local": local, "attrs": attrs,
                                  "parent": stack[-1] if stack else -1, "start": len(self.nodes),
                                  "end": None, "relop_below": False})
            stack.append(len(self.elements) - 1)

        def end(_name):
            flush()
            idx = stack.pop()
            el = self.elements[idx]
            el["end"] = len(self.nodes)
            if stack:
                parent = self.elements[stack[-1]]
                if el["relop_below"] or (el["local"] == "RelOp" and el["ns"] == self.root_ns):
                    parent["relop_below"] = True

        def chars(data):
            buf.append(data)

        def cdata_start():
            flush()
            state["cdata"] = True

        def cdata_end():
            flush(cdata=True)
            state["cdata"] = False

        def other(*_args):
            flush()

        p = expat.ParserCreate(namespace_separator=" ")
        p.StartDoctypeDeclHandler = _refuse
        p.EntityDeclHandler = _refuse
        p.StartElementHandler = start
        p.EndElementHandler = end
        p.CharacterDataHandler = chars
        p.StartCdataSectionHandler = cdata_start
        p.EndCdataSectionHandler = cdata_end
        p.CommentHandler = other
        p.ProcessingInstructionHandler = other
        self.root_ns = None

        orig_start = start

        def start_first(name, attrs):
            if self.root_ns is None:
                self.root_ns = _split(name)[0]
            orig_start(name, attrs)

        p.StartElementHandler = start_first
        p.Parse(content, True)


def parse(content: str | None) -> _Walk | None:
    """The walk of a well-formed document, or None."""
    if content is None:
        return None
    try:
        return _Walk(content)
    except (expat.ExpatError, RefusedDocumentType, ValueError):
        return None


def document_check(content: str | None) -> tuple[bool, str | None, str | None]:
    """(well_formed, root local name, root namespace URI or '')."""
    walk = parse(content)
    if walk is None or not walk.elements:
        return False, None, None
    root = walk.elements[0]
    return True, root["local"], root["ns"]


def commands(content: str | None, tag: str = "CMD") -> list[tuple[int, str | None, str | None]]:
    """(ordinal, first text node, parent's full text) for every ``tag`` element, in document order."""
    walk = parse(content)
    if walk is None:
        return []
    out = []
    ordinal = 0
    for idx, el in enumerate(walk.elements):
        if el["local"] != tag:
            continue
        ordinal += 1
        first = None
        for j in range(el["start"], el["end"]):
            if walk.node_parent[j] == idx:
                first = walk.nodes[j]
                break
        parent_text = None
        if el["parent"] >= 0:
            parent = walk.elements[el["parent"]]
            parent_text = "".join(walk.nodes[parent["start"]:parent["end"]])
        out.append((ordinal, first, parent_text))
    return out


def _decimal(text: str | None) -> Decimal | None:
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    return value if value.is_finite() else None


def plan_leaves(content: str | None) -> list[tuple[int | None, str | None, str | None, int]]:
    """(node_id, physical_op, cost text, rank) for every leaf RelOp of the root's namespace.

    Leaves are ranked by numeric cost ascending, then document order; a leaf
    without a readable cost ranks last.
    """
    walk = parse(content)
    if walk is None:
        return []
    leaves = []
    for order, el in enumerate(walk.elements):
        if el["local"] == "RelOp" and el["ns"] == walk.root_ns and not el["relop_below"]:
            attrs = el["attrs"]
            node = attrs.get("NodeId")
            try:
                node_id = int(node) if node is not None else None
            except ValueError:
                node_id = None
            cost_text = attrs.get("EstimatedTotalSubtreeCost")
            leaves.append((node_id, attrs.get("PhysicalOp"), cost_text, _decimal(cost_text), order))
    leaves.sort(key=lambda r: (r[3] is None, r[3] if r[3] is not None else Decimal(0), r[4]))
    return [(n, op, text if cost is not None else None, rank + 1)
            for rank, (n, op, text, cost, _o) in enumerate(leaves)]
