"""Format pairs of chosen and rejected conversations for preference training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    lower,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import clip, int_div, fill_null
from signalmill.llm.batches import (
    flatten_lists,
    to_list_array,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.bpe import BytePairCodec
from signalmill.llm.fragments import TOKENISER_SLICE_BYTES
from signalmill.operators.joins import bloom_prefilter
from signalmill.operators.ordered import number_rows
from signalmill.operators.skew import skew_join
from signalmill.sources.storage import materialize, scratch_tables

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
# Composite key that identifies a distinct turn; ``draw`` is a hash of role and text.
_TURN_COLUMNS = ["conv_id", "side", "turn", "draw"]
_PAIR_COLUMNS = ("prompt_turns", "usable", "rejected_turns")
_SECTIONS = ("prompt", *SIDES)
_RENDERED_SCHEMA = ", ".join(
    [
        *(f"{section} string, {section}_ids array<int>" for section in _SECTIONS),
        *(f"{side}_mask array<tinyint>" for side in SIDES),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as a role header, its text and an end token. Only ``learned_role`` turns count toward the loss."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_token: str = "<|endoftext|>"
    learned_role: str = "assistant"

    def render(
        self, conversations: pa.Array, codec: BytePairCodec
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the rendered text, token ids and loss mask of each conversation.

        Headers and texts are encoded separately, so no token spans a mask boundary.
        """
        turns, turn_offsets = flatten_lists(conversations)
        roles = turns.field("role").cast(pa.string())
        texts = turns.field("text").cast(pa.string())
        headers = pc.binary_join_element_wise(
            self.before_role, roles, self.after_role, ""
        )
        interleave_idx = np.arange(2 * len(turns)).reshape(2, len(turns)).T.ravel()
        ids, segment_offsets = codec.encode(
            pa.concat_arrays([headers, texts]).take(interleave_idx)
        )
        is_target = pc.equal(roles, self.learned_role).to_numpy(zero_copy_only=False)
        mask = np.repeat(
            np.concatenate([np.zeros_like(is_target), is_target])[interleave_idx],
            np.diff(segment_offsets),
        )
        turn_ends = segment_offsets[2::2]
        id_offsets = segment_offsets[2 * turn_offsets] + turn_offsets
        return (
            pc.binary_join(
                to_list_array(
                    pc.binary_join_element_wise(headers, texts, self.end_token, ""),
                    turn_offsets,
                ),
                "",
            ),
            to_list_array(
                np.insert(ids, turn_ends, codec.special_ids[self.end_token]), id_offsets
            ),
            to_list_array(
                np.insert(mask, turn_ends, is_target).astype(np.int8), id_offsets
            ),
        )


def _clean_turns(turns: DataFrame, side: str) -> DataFrame:
    role = coalesce(nullif(lower(trim(whole_text("role"))), lit("")), lit(UNKNOWN_ROLE))
    cleaned = turns.select(
        "conv_id", "turn", *alias_columns(side=lit(side), role=role, text=whole_text())
    )
    return cleaned.withColumn("draw", xxhash64("role", "text"))


def _find_divergence_points(numbered_turns: DataFrame) -> DataFrame:
    """Return each pair's last position, prompt and rejected turn counts, and whether both completions have a target turn."""
    position = col("position")
    sides_match = (count("*") == len(SIDES)) & (F.min("draw") == F.max("draw"))
    target_flags = {
        side: bool_or(col("learned") & (col("side") == side)) for side in SIDES
    }
    rejected_turns = count_if(col("side") == "rejected")
    aligned = numbered_turns.groupBy("conv_id", position).agg(
        *alias_columns(same=sides_match, rejected_turns=rejected_turns, **target_flags)
    )
    divergence_point = coalesce(
        F.min(when(~col("same"), position)), F.max(position) + 1
    )
    chosen_has_target, rejected_has_target = (
        F.max(when(col(side), position).otherwise(-1)) >= divergence_point
        for side in SIDES
    )
    lengths = alias_columns(
        last=F.max(position),
        prompt_turns=divergence_point,
        rejected_turns=F.sum("rejected_turns"),
    )
    return aligned.groupBy("conv_id").agg(
        *lengths, (chosen_has_target & rejected_has_target).alias("usable")
    )


def _plan_output_layout(
    turns: DataFrame, target_role: str, turns_per_row: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return output row metadata, the ``part`` of each turn beyond part 0, and the rejected completions' turn hashes.

    All three are computed from hashes, so no text is shuffled.
    """
    with scratch_tables(turns.sparkSession) as store:
        turn_keys = store(
            turns.select(
                *_TURN_COLUMNS, (col("role") == target_role).alias("learned")
            ).distinct()
        )
        numbered_turns = store(
            number_rows(turn_keys, ["conv_id", "side"], ["turn", "draw"], "position")
        )
        part_ids = explode(sequence(lit(0), int_div("last", turns_per_row))).alias(
            "part"
        )
        overflow_turns = numbered_turns.select(
            *_TURN_COLUMNS, int_div("position", turns_per_row).alias("part")
        ).filter("part > 0")
        parts = materialize(
            _find_divergence_points(numbered_turns).select(
                "conv_id", part_ids, *_PAIR_COLUMNS
            )
        )
        prompt_lengths = parts.filter("part = 0").select("conv_id", "prompt_turns")
        rejected = skew_join(
            numbered_turns.filter("side = 'rejected'"),
            prompt_lengths,
            ["conv_id"],
            "inner",
            null_safe=True,
        )
        return (
            parts,
            materialize(overflow_turns),
            materialize(rejected.filter("position >= prompt_turns").select("draw")),
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    codec: BytePairCodec,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair's longest common turn prefix as the prompt, and the rest of each side as its completion.

    Both inputs contain turns (``conv_id``, ``turn``, ``role``, ``text``) and are paired on ``conv_id``. The result has
    ``conv_id``, ``part``, the number of ``prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected`` with
    their ``*_ids``, and for both completions a ``*_mask`` that is 1 on the text and end token of target turns (those
    with the template's ``learned_role``). ``usable`` is true if both completions have a target turn, so it is false
    when the sides are identical or one is missing. Create the codec with ``match_special=False`` so that a text
    cannot inject an end token.

    Each pair is one row with ``part`` 0. A pair with more than ``turns_per_row`` turns overflows into further parts,
    whose columns concatenate in order, so long conversations are neither truncated nor collected into one task. The
    prefix is computed from turn hashes. Texts are shuffled once, and most of the prompt's second copy is filtered
    out before the shuffle.

    Input rows are deduplicated. Turns are ordered by ``turn``, nulls first, with ties broken by a hash of role and
    text. Roles are lowercased; a null or blank role becomes ``unknown``, and a null text is treated as empty. A null
    ``conv_id`` is treated as a regular key. Other columns are ignored, and empty inputs give an empty result.
    """
    chosen, rejected = map(_clean_turns, (chosen, rejected), SIDES)
    parts, overflow_turns, completion_hashes = _plan_output_layout(
        chosen.union(rejected), template.learned_role, turns_per_row
    )
    turns = chosen.union(bloom_prefilter(rejected, completion_hashes, "draw"))
    turns_with_part = skew_join(
        turns, overflow_turns, _TURN_COLUMNS, null_safe=True
    ).withColumn("part", fill_null("part", 0))
    turn = struct("turn", "draw", "role", "text")
    turns_by_side = {
        side: sort_array(collect_set(when(col("side") == side, turn))) for side in SIDES
    }
    grouped = (
        turns_with_part.unionByName(parts, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            *alias_columns(
                **{name: F.max(name) for name in _PAIR_COLUMNS}, **turns_by_side
            )
        )
    )
    prompt_count, rejected_count = (
        clip(col(name) - col("part") * turns_per_row, 0, turns_per_row).cast("int")
        for name in ("prompt_turns", "rejected_turns")
    )
    # Only some of the rejected side's prompt turns pass the Bloom filter, so slice its completion from the end.
    sections = alias_columns(
        prompt=F.slice("chosen", 1, prompt_count),
        chosen=F.slice("chosen", prompt_count + 1, turns_per_row),
        rejected=F.slice(
            "rejected",
            size("rejected") - (rejected_count - prompt_count) + 1,
            turns_per_row,
        ),
    )
    pairs = grouped.select("conv_id", "part", "prompt_turns", "usable", *sections)

    def render(*conversations: pa.Array) -> dict:
        columns = {}
        for section, turn_lists in zip(_SECTIONS, conversations):
            columns.update(
                zip(
                    (section, f"{section}_ids", f"{section}_mask"),
                    template.render(turn_lists, codec),
                )
            )
        return columns

    return with_kernel_columns(
        pairs, render, _RENDERED_SCHEMA, *_SECTIONS, slice_bytes=TOKENISER_SLICE_BYTES
    )
