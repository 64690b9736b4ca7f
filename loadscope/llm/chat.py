"""Rebuild conversations from event logs and render them as training text.

A log holds what happened while people chatted: messages started, text streamed in
pieces, earlier messages edited, answers regenerated.  Events are put in order by
conversation and sequence number and folded into the final messages, which are then
rendered with turn markers and a mask of the parts to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows

#: Event kinds: start (a new message with its role), delta (more text), edit (new whole text) and
#: regenerate (the message begins again, empty).
KINDS = ("start", "delta", "edit", "regenerate")
HEAD, TAIL = "### ", "\n</turn>\n"
_CONTROL = re.compile(r"\\*(?:###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")


def escape(text: str) -> str:
    """Put a backslash before every control string, and before backslashes that lead up to one."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[1], text)


def render(messages: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted conversation, and the [start, end) code points of the assistant's texts in it.

    A null role is written like an empty one.
    """
    parts, mask, at = [], [], 0
    for role, text in messages:
        head = f"{HEAD}{quote(role or '', safe=' ')}:"
        body = escape(text or "")
        start = at + len(head) + 1
        if role == "assistant":
            mask.append((start, start + len(body)))
        parts.append(f"{head} {body}{TAIL}")
        at += len(parts[-1])
    return "".join(parts), mask


_TURN = re.compile(r"### ([^:]*): (.*?)\n</turn>\n", re.S)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold(events: Iterable[dict]) -> list[tuple[str | None, str | None]]:
    """Final messages of one conversation, in the order they were started.

    Events that name a message never started are ignored.
    """
    roles: dict[int, str | None] = {}
    texts: dict[int, list[str]] = {}
    for event in events:
        message, kind, text = event["message"], event["kind"], event["text"]
        if kind == "start":
            roles[message], texts[message] = event["role"], [text or ""]
        elif message in texts:
            if kind == "delta":
                texts[message].append(text or "")
            else:
                texts[message] = [text or ""] if kind == "edit" else []
    return [(roles[m], "".join(texts[m])) for m in roles]


def _conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        text, mask = render(fold(row["events"]))
        yield {"conversation": row["conversation"], "formatted": text, "mask": [list(m) for m in mask]}


def format_conversations(events: DataFrame) -> DataFrame:
    """(conversation, formatted, mask) of each conversation of an event log.

    ``events`` has conversation, seq, message, kind (see ``KINDS``), role and text.
    A conversation is one training text, so its events meet in one task.  Events with equal ``seq`` are ordered by message,
    kind and text; repeated events count each time.  Events without a conversation
    form one of their own.
    """
    kind = events.schema["conversation"].dataType.simpleString()
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    entry = F.struct("seq", "message", number.alias("order"), "kind", "role", "text")
    logs = events.groupBy("conversation").agg(F.array_sort(F.collect_list(entry)).alias("events"))
    return map_rows(logs, _conversations, f"conversation {kind}, formatted string, mask array<array<int>>")


def _summaries(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        turns = parse(row["formatted"])
        loss = "".join(unescape(row["formatted"][start:end]) for start, end in row["mask"])
        yield {"conversation": row["conversation"], "n_turns": len(turns),
               "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
               "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest(),
               "formatted_chars": len(row["formatted"])}


def summarise(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text under the mask."""
    kind = formatted.schema["conversation"].dataType.simpleString()
    return map_rows(formatted, _summaries, f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                    "loss_sha256 string, formatted_chars long")
