"""Checksums for validating formatted conversations against their source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chat import parse_contents, unescape
from tallyhouse.llm.tasks import map_partitions

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_attachments long, attachment_tokens long, "
    "attachments_sha256 string"
)


def conversation_digests(formatted_df: DataFrame, in_order: bool = False) -> DataFrame:
    """Parse the output of `format_conversations` and return one digest row per conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text within the loss spans. Checksums are order-dependent, so
    each conversation's pieces are streamed through a single task, one at a time. Set `in_order` to
    skip the shuffle when the rows come directly from formatting with `block_turns=None`.

    Placeholders are excluded from a turn's text. `attachments_sha256` hashes one space-separated
    line per attachment: turn index, offset in the turn's text, kind, token count and URI.
    """
    if not in_order:
        sort_cols = "conv_id", F.asc_nulls_last("block"), "piece"
        formatted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
            *sort_cols
        )
    pieces_df = formatted_df.select(
        "conv_id", "text", "loss_spans", "n_tokens", "attachments"
    )
    return map_partitions(pieces_df, _compute_digests, DIGEST_SCHEMA)


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        attachments_hash = hashlib.sha256()
        n_turns = loss_chars = total_chars = total_tokens = n_attachments = (
            attachment_tokens
        ) = 0
        for _, text, loss_spans, n_tokens, attachments in pieces:
            for role, content, turn_attachments in parse_contents(text, attachments):
                turns_hash.update(f"{role}\n{content}\n".encode())
                for offset, item in turn_attachments:
                    reference = f"{item['kind']} {item['tokens']} {item['uri'] or ''}"
                    attachments_hash.update(
                        f"{n_turns} {offset} {reference}\n".encode()
                    )
                    attachment_tokens += item["tokens"]
                n_attachments += len(turn_attachments)
                n_turns += 1
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            total_chars += len(text)
            total_tokens += n_tokens
        checksums = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        yield conv_id, *checksums, total_chars, total_tokens, n_attachments, attachment_tokens, attachments_hash.hexdigest()
