"""Format conversations with any chat template, and find out what each turn became.

A template is a function from messages to text that is only called, never
looked into.  It renders a conversation up to one turn and up to the next; what
the second output has more is that turn's span.  Where the second output does
not begin with the first, the template has rewritten history.

A template may look at any earlier message, so every prefix is rendered whole.
A turn costs time in proportion to the conversation before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict]], str]
_CONTROL = r"(/?(?:s>|INST\]))"


def inst_template(messages: list[dict]) -> str:
    """``<s>role``, a line break, the text and ``</s>`` for each message, with control strings in texts escaped."""
    return "".join(f"<s>{escape(m['role']).replace('\n', '<\\n>')}\n{escape(m['content'])}</s>" for m in messages)


def escape(text: str) -> str:
    """Put a backslash into ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``; :func:`unescape` takes one out."""
    return re.sub(r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text from one turn's span of :func:`inst_template`."""
    role, text = piece.removeprefix("<s>").removesuffix("</s>").split("\n", 1)
    return unescape(role.replace("<\\n>", "\n")), unescape(text)


def locate_turn(before: list[dict], message: dict, template: Template) -> dict:
    """What ``message`` adds after the messages ``before``.

    ``piece`` is the new text and ``replaced`` the number of characters of the
    earlier output that it replaces (0 unless the template rewrites history).
    ``text_from`` and ``text_to`` bound the message's own text in the piece;
    they are found by rendering two other texts in its place and looking where
    the outputs begin and cease to differ.
    """
    return _compare(template(before) if before else "", template([*before, message]), before, message, template)


def _compare(earlier: str, whole: str, before: list[dict], message: dict, template: Template) -> dict:
    start = _shared(earlier, whole)
    one, other = (template([*before, message | {"content": text}]) for text in ("A", "B"))
    head, tail = _shared(one, other), _shared(one[::-1], other[::-1])
    return {
        "piece": whole[start:],
        "replaced": len(earlier) - start,
        "text_from": head - start,
        "text_to": len(whole) - tail - start,
    }


def _shared(a: str, b: str) -> int:
    """How many characters both begin with, found by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def format_turns(conversations: DataFrame, template: Template = inst_template) -> DataFrame:
    """Format conversations given as rows of ``conv_id, turn, role, text``.

    Returns a row per turn, sorted within each conversation: ``conv_id``,
    ``number`` from 0, ``piece``, ``replaced``, ``text_from``, ``text_to`` (see
    :func:`locate_turn`) and ``loss``, true for the assistant's turns, whose own
    text is what a model learns.  Null roles and texts are empty.  Turns with
    the same number, repeated rows too, follow each other by role and text.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    shape = turns.select("conv_id").schema.add("number", "long").add("piece", "string").add("replaced", "long")
    shape = shape.add("text_from", "long").add("text_to", "long").add("loss", "boolean")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, earlier = object(), [], ""
        for batch in batches:
            rows = []
            for conversation, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conversation != current:
                    current, before, earlier = conversation, [], ""
                message = {"role": role, "content": text}
                whole = template([*before, message])
                located = _compare(earlier, whole, before, message, template)
                rows.append(located | {"number": len(before), "loss": role == "assistant"})
                before.append(message)
                earlier = whole
            yield pd.DataFrame(rows, columns=shape.names[1:]).assign(conv_id=batch["conv_id"].to_numpy())[shape.names]

    order = ["conv_id", "turn", "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInPandas(locate, shape)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the output of :func:`format_turns` back and sum up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask, unescaped), ``formatted_chars``, and
    ``rewrites_history``.
    """
    shape = formatted.select("conv_id").schema.add("n_turns", "long").add("turns_sha256", "string")
    shape = shape.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
    shape = shape.add("rewrites_history", "boolean")

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if one is None or row.number == 0:
                    done += [one.result()] if one else []
                    one = _Digest(row.conv_id)
                one.add(row)
            yield pd.DataFrame(done, columns=shape.names)
        if one:
            yield pd.DataFrame([one.result()], columns=shape.names)

    return formatted.mapInPandas(sum_up, shape)


class _Digest:
    def __init__(self, conversation):
        self.conversation, self.turns, self.loss = conversation, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.replaced = 0

    def add(self, row) -> None:
        role, text = read_turn(row.piece)
        self.turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        self.n_turns += 1
        self.formatted_chars += len(row.piece) - row.replaced
        self.replaced += row.replaced
        if row.loss:
            learnt = unescape(row.piece[row.text_from : row.text_to])
            self.loss.update(learnt.encode("utf-8", "replace"))
            self.loss_chars += len(learnt)

    def result(self) -> tuple:
        digests = self.turns.hexdigest(), self.loss.hexdigest()
        return self.conversation, self.n_turns, digests[0], self.loss_chars, digests[1], self.formatted_chars, self.replaced > 0
