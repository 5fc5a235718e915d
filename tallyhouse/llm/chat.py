"""Format multimodal conversations as training text.

A turn is rendered as `<|im_start|>role`, a newline, its parts in order, `<|im_end|>` and a newline.
A visitor flattens the parts: text is copied, while image, audio and document parts become
placeholders such as `<|image|>`, with their URIs and expanded token counts recorded as attachments.

Every special token starts with `<|`. Text is escaped by inserting an extra backslash between those
two characters, so it cannot inject a turn or a placeholder. Unescaping removes one backslash.
"""

import base64
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from math import ceil, isfinite
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import batch_by_size, map_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
PLACEHOLDER_PATTERN = re.compile(r"<\|(\w+)\|>")
# Per-turn overhead: the start and end markers, the role and two newlines.
TOKENS_PER_TURN = 5
# Pre-tokenization regex for byte-level BPE.
BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ATTACHMENTS_TYPE = "array<struct<kind: string, uri: string, offset: int, tokens: long>>"
RENDERED_SCHEMA = (
    "conv_id long, turn long, text string, body int, learnt boolean, n_tokens long, "
    f"attachments {ATTACHMENTS_TYPE}"
)
PIECE_SCHEMA = (
    "conv_id long, block long, piece int, text string, n_turns long, n_tokens long, "
    f"loss_spans array<struct<start: int, end: int>>, attachments {ATTACHMENTS_TYPE}"
)

Part = Mapping[str, object]


def count_words(text: str) -> int:
    """Approximate the token count by counting whitespace-separated words."""
    return len(text.split())


def load_bpe_counter(ranks_file: str) -> Callable[[str], int]:
    """Build a token counter from a tiktoken rank file. The file is only needed on the driver."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        Path(ranks_file).stem,
        pat_str=BPE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for which roles contribute to the loss and how each part type's tokens are counted."""

    learnt_roles: tuple[str, ...] = ("assistant",)
    count_tokens: Callable[[str], int] = count_words
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25
    tokens_per_page: int = 256


@dataclass
class PartFlattener:
    """Visitor that flattens a turn's parts into its body, attachments and token count."""

    template: ChatTemplate
    body: str = ""
    n_tokens: int = 0
    attachments: list[dict] = field(default_factory=list)

    def visit(self, parts: Sequence[Part]) -> "PartFlattener":
        """Visit parts in order, merging adjacent text so split special tokens are also escaped."""
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for visitor, group in groupby(
            parts, lambda part: visitors.get(part.get("type"))
        ):
            if visitor is None:
                self.visit_text("".join(part.get("text") or "" for part in group))
            else:
                for part in group:
                    visitor(part)
        return self

    def visit_text(self, text: str) -> None:
        """Append the escaped text and count its tokens with the template's counter."""
        escaped = escape(text)
        self.body += escaped
        self.n_tokens += self.template.count_tokens(escaped)

    def visit_image(self, part: Part) -> None:
        """Add an image attachment, counting one token per patch."""
        patch_size = self.template.image_patch_pixels
        n_cols, n_rows = (
            ceil(_get_dimension(part, dim) / patch_size) for dim in ("width", "height")
        )
        self._attach(part, n_cols * n_rows)

    def visit_audio(self, part: Part) -> None:
        """Add an audio attachment, with a token count proportional to its duration."""
        self._attach(
            part,
            ceil(
                _get_dimension(part, "seconds") * self.template.audio_tokens_per_second
            ),
        )

    def visit_document(self, part: Part) -> None:
        """Add a document attachment, with a token count proportional to its page count."""
        self._attach(
            part, _get_dimension(part, "pages") * self.template.tokens_per_page
        )

    def _attach(self, part: Part, n_tokens: int) -> None:
        kind, n_tokens = part["type"], max(n_tokens, 1)
        self.attachments.append(
            {
                "kind": kind,
                "uri": part.get("uri"),
                "offset": len(self.body),
                "tokens": n_tokens,
            }
        )
        self.body += f"<|{kind}|>"
        self.n_tokens += n_tokens


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int | None = 1024,
    piece_chars: int = 2**20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` as text with a loss mask.

    Each part is a struct with a `type` and, depending on the type, `text`, `uri`, `width`,
    `height`, `seconds` or `pages`. Output rows have `conv_id`, `text`, `n_turns`, `n_tokens` (with
    attachments expanded), `attachments` and `loss_spans`, which marks the turn bodies included in
    the loss. Offsets are in code points, relative to that row's text.

    Each conversation produces one row unless it is very large. It is split at turn boundaries into
    one `block` per `block_turns` turn numbers, and into a new `piece` within the block after
    `piece_chars` characters. Sort by block (nulls last) and piece to restore the order. If
    `block_turns` is None there is a single block, so a conversation's rows are contiguous within
    one partition.

    Turns with a null number sort last, ties are broken by formatted text, and duplicate rows are
    kept. Null roles, texts and parts are treated as empty, and null ids form one conversation.
    Parts of an unknown type are treated as text, and an attachment without dimensions counts as
    one token.
    """
    rendered_df = map_partitions(
        turns_df.select("conv_id", "turn", "role", "parts"),
        partial(_render_turns, template=template),
        RENDERED_SCHEMA,
    )
    turn = F.col("turn")
    sorted_df = (
        rendered_df.withColumn(
            "block", F.floor(turn / block_turns) if block_turns else F.lit(0)
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", turn.asc_nulls_last(), "text", "attachments"
        )
        .select("conv_id", "block", "text", "body", "learnt", "n_tokens", "attachments")
    )
    return map_partitions(
        sorted_df, partial(_concat_turns, piece_chars=piece_chars), PIECE_SCHEMA, 64
    )


def escape(text: str) -> str:
    """Escape all special tokens in the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs, leaving placeholders in place."""
    return [
        (unquote(role), unescape(body))
        for role, body in TURN_PATTERN.findall(formatted_text)
    ]


def parse_contents(
    formatted_text: str, attachments: Sequence[Part]
) -> list[tuple[str, str, list]]:
    """Parse each turn into its role, its text without placeholders, and its attachments.

    Each placeholder is looked up in the `attachments` recorded for the formatted text and returned
    as an (offset in the turn's text, attachment) pair.
    """
    attachment_index = {(item["offset"], item["kind"]): item for item in attachments}
    turns = []
    for turn in TURN_PATTERN.finditer(formatted_text):
        (start, end), content, turn_attachments = turn.span(2), "", []
        for placeholder in PLACEHOLDER_PATTERN.finditer(formatted_text, start, end):
            content += unescape(formatted_text[start : placeholder.start()])
            turn_attachments.append(
                (len(content), attachment_index[placeholder.start(), placeholder[1]])
            )
            start = placeholder.end()
        turns.append(
            (
                unquote(turn[1]),
                content + unescape(formatted_text[start:end]),
                turn_attachments,
            )
        )
    return turns


def _get_dimension(part: Part, name: str) -> float:
    value = part.get(name) or 0
    return value if isfinite(value) and value > 0 else 0


def _render_turns(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, turn, role, parts in rows:
        flattened = PartFlattener(template).visit(
            [part for part in parts or [] if part]
        )
        header = f"{TURN_START}{quote(role or '')}\n"
        text = header + flattened.body + TURN_END
        is_trainable = role in template.learnt_roles
        n_tokens = flattened.n_tokens + TOKENS_PER_TURN
        yield conv_id, turn, text, len(
            header
        ), is_trainable, n_tokens, flattened.attachments


def _concat_turns(rows: Iterator[tuple], piece_chars: int) -> Iterator[tuple]:
    for block_key, block_rows in groupby(rows, itemgetter(0, 1)):
        for piece, turns in enumerate(
            batch_by_size(block_rows, piece_chars, lambda row: len(row[2]))
        ):
            texts = []
            loss_spans = []
            attachments = []
            length = 0
            total_tokens = 0
            for (
                _,
                _,
                text,
                body_offset,
                is_trainable,
                n_tokens,
                turn_attachments,
            ) in turns:
                start = length + body_offset
                length = length + len(text)
                total_tokens = total_tokens + n_tokens
                texts.append(text)
                attachments += [
                    {**item, "offset": start + item["offset"]}
                    for item in turn_attachments
                ]
                if is_trainable:
                    loss_spans.append((start, length - len(TURN_END)))
            yield *block_key, piece, "".join(texts), len(
                turns
            ), total_tokens, loss_spans, attachments
