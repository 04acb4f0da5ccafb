"""Chat formatting: conversations become training windows with a loss mask.

A conversation is cut into windows of whole turns that fit a token budget. Every window starts with
the conversation's system turn, then repeats a limited tail of the turns before it as context, then
brings new turns. The loss mask covers the text of new assistant turns only, so each assistant text
is a target exactly once, however often it is repeated as context.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.batches import stream_groups

OPEN, CLOSE = "### ", "</turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*)</turn>\n", re.DOTALL)
WINDOWS = "window int, text string, repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Put a backslash before every control string, so that text cannot end or open a turn."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def count_words(text: str) -> int:
    """Rough token count: white-space words; pass a tokenizer's own count for an exact budget."""
    return len(text.split())


def windows(turns: Iterator[tuple[str, str]], budget: int, history: int,
            count: Callable[[str], int]) -> Iterator[tuple[int, str, int, list[tuple[int, int]]]]:
    """Cut (role, text) turns into windows; holds one window and its history in memory.

    Prefix sums of the turns' tokens choose the spans: a window takes new turns while system turn,
    history and new turns fit `budget`, and at least one. History is the longest run of turns just
    before them of at most `history` tokens. A turn above the budget gets a window of its own.
    """
    system: list[tuple[str, str]] = []
    held: list[tuple[str, str]] = []
    sums = [0]  # sums[i]: tokens of held[:i]
    new = number = 0  # held[new:] are the turns that no window has brought yet
    room = budget

    def close() -> tuple[int, str, int, list[tuple[int, int]]]:
        start = bisect_left(sums, sums[new] - history, 0, new)
        while start < new and sums[-1] - sums[start] > room:
            start += 1  # a large new turn leaves less room for history
        return _format(number, system if number else [], held[start:new], held[new:])

    for role, text in turns:
        tokens = count(text)
        if number == 0 and not held and role == "system":
            system, room = [(role, text)], max(0, budget - tokens)
        if new < len(held) and sums[-1] - sums[new] + tokens > room - min(history, sums[new]):
            yield close()
            number += 1
            keep = bisect_left(sums, sums[-1] - history)
            held, sums = held[keep:], [s - sums[keep] for s in sums[keep:]]
            new = len(held)
        held.append((role, text))
        sums.append(sums[-1] + tokens)
    if held:
        yield close()


def _format(number: int, system: list, history: list, new: list) -> tuple[int, str, int, list[tuple[int, int]]]:
    context = system + [t for t in history if t not in system]
    parts, loss, at = [], [], 0
    for i, (role, text) in enumerate(context + new):
        head, body = f"{OPEN}{escape(role)}: ", escape(text)
        if i >= len(context) and role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return number, "".join(parts), len(context), loss


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def format_chats(turns: DataFrame, budget: int = 1024, history: int = 256,
                 count: Callable[[str], int] = count_words) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, repeated, loss.

    `turns` has conv_id, turn, role and text; other columns are ignored. `repeated` is the number of
    leading turns that only give context; `loss` lists the character spans to train on. Turns are
    ordered by `turn`, ties by role and text; repeated rows are repeated turns. Null role or text
    counts as empty. Conversations are streamed, so their length is not limited by memory.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def handle(key, group):
        for made in windows(((r[2], r[3]) for r in group), budget, history, count):
            yield key + made

    kind = rows.schema["conv_id"].dataType.simpleString()
    return stream_groups(rows, ["conv_id"], ["turn", "role", "text"], f"conv_id {kind}, {WINDOWS}", handle)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns and loss text with digests, and their length."""
    def handle(key, group):
        turns, targets = sha256(), sha256()
        n_turns = loss_chars = length = 0
        for _, _, text, repeated, loss in group:
            length += len(text)
            for role, body in parse(text)[repeated:]:
                n_turns += 1
                turns.update(f"{role}\n{body}\n".encode())
            for span in loss:
                target = unescape(text[span["start"]:span["end"]])
                loss_chars += len(target)
                targets.update(target.encode())
        yield (*key, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), length)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return stream_groups(formatted.select("conv_id", "window", "text", "repeated", "loss"), ["conv_id"], ["window"],
                         f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                         "formatted_chars long", handle)
