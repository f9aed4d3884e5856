"""Detect personal data (PII) using exact patterns plus a conditional random field (CRF) over word shapes.

A word's *shape* has ``X`` for each run of uppercase letters, ``x`` for each run of other letters and ``d`` for each
digit, or ``c`` if the number passes the card checksum; other characters are unchanged. The CRF tags the words of
each line, so a few hundred labelled lines are enough to learn formats that no pattern covers, such as national
phone numbers or grouped account numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count_if,
    explode,
    size,
    try_divide,
)

from nearkin.llm.arrays import lists_by_row, merge_ranges, flag_run_starts, struct_array
from nearkin.llm.batches import (
    Columns,
    TextBatch,
    WordSpans,
    with_batch_columns,
    byte_class,
    dictionary_encode,
)
from nearkin.llm.crf import Crf, Sequences, fit_crf
from nearkin.llm.fitting import bounded_sample
from nearkin.llm.personal_patterns import PATTERN_KINDS, is_card, find_pattern_spans

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_CHARS = 500
SPAN_LABELS_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
# Minimum length of a card number, and a pattern for runs of at least that many digits.
CARD_DIGITS = 13
LONG_NUMBER = re.compile(rb"d(?:[ -]?d){%d,}+" % (CARD_DIGITS - 1))
SEPARATORS = r"""\x00-\x20"',;<=>|"""
TOKEN_BYTES = byte_class(f"[^{SEPARATORS}]")
SHAPE_CLASSES = {
    r"[a-z\x80-\xFF]": "x",
    "[A-Z]": "X",
    "[0-9]": "d",
    f"[{SEPARATORS}]": " ",
}
SHAPE_TABLE = bytes(
    ord(
        next(
            (
                symbol
                for pattern, symbol in SHAPE_CLASSES.items()
                if re.match(pattern, character)
            ),
            character,
        )
    )
    for character in map(chr, range(256))
)
TRAILING_PUNCTUATION = b".:!?*#%&$~"
OUTSIDE_LABEL = ("", False)
BOUNDARY_FEATURE = "border"
SPANS_SCHEMA = (
    "personal_data array<struct<kind string, start int, end int, by_pattern boolean>>"
)


@dataclass(frozen=True)
class PersonalDataTagger:
    """A fitted CRF tagger. The model size is bounded by its training sample.

    Attributes:
        columns: Maps each known feature to its column index in the feature matrix.
        labels: Each label's kind and whether it continues a span. The first is ``OUTSIDE_LABEL``.
    """

    columns: dict[str, int]
    labels: list[tuple[str, bool]]
    crf: Crf

    def spans(self, texts: TextBatch) -> list[tuple[str, int, int]]:
        """Return the kind and byte range of each predicted span in a batch, excluding trailing punctuation."""
        words = WordSpans(texts, TOKEN_BYTES)
        label_ids = self.crf.decode(
            *_build_line_sequences(words, *_encode_shapes(words), self.columns)
        )
        predicted = []
        for i in np.flatnonzero(label_ids).tolist():
            (kind, is_continuation), start, end = (
                self.labels[label_ids[i]],
                int(words.starts[i]),
                int(words.ends[i]),
            )
            follows_same_kind = i and self.labels[label_ids[i - 1]][0] == kind
            if (
                is_continuation
                and follows_same_kind
                and b"\n" not in texts.data[words.ends[i - 1] : start]
            ):
                start = predicted.pop()[1]
            predicted.append((kind, start, end))
        trimmed = (
            (
                kind,
                start,
                start + len(texts.data[start:end].rstrip(TRAILING_PUNCTUATION)),
            )
            for kind, start, end in predicted
        )
        return [(kind, start, end) for kind, start, end in trimmed if start < end]


def fit_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    penalty: float = 0.3,
) -> PersonalDataTagger:
    """Fit a tagger on rows of ``text`` and ``spans``, each span a ``kind``, ``start`` and ``end`` in code points.

    Texts of any length are split into lines of at most ``max_chars``. Up to ``max_examples`` distinct lines are
    sampled by hash, half with a span and half without. Rows with a null in either column are skipped, as are
    spans with a null field. If there are no spans to train on, the tagger predicts none.
    """
    lines = _split_labelled_lines(labelled, max_chars)
    has_spans = size("spans") > 0
    positives, negatives = (
        bounded_sample(lines.filter(condition), max_examples // 2)
        for condition in (has_spans, ~has_spans)
    )
    examples = positives.union(negatives).toArrow()
    words = WordSpans(TextBatch(examples["text"].combine_chunks()), TOKEN_BYTES)
    starts = words.texts.offsets_at(words.starts)
    ends = words.texts.offsets_at(words.ends)
    tags = [OUTSIDE_LABEL] * len(words)
    for first, stop, spans in zip(
        words.bounds[:-1], words.bounds[1:], examples["spans"].to_pylist(), strict=True
    ):
        for span in (span for span in spans if span and None not in span.values()):
            overlapping = np.flatnonzero(
                (starts[first:stop] < span["end"]) & (ends[first:stop] > span["start"])
            )
            for position, word_index in enumerate(first + overlapping):
                tags[word_index] = (span["kind"], position > 0)

    labels = sorted({OUTSIDE_LABEL, *tags})
    codes, shapes = _encode_shapes(words)
    feature_names = sorted({BOUNDARY_FEATURE}.union(*map(_shape_features, shapes)))
    feature_index = {name: i for i, name in enumerate(feature_names)}
    label_ids = np.array([labels.index(tag) for tag in tags], np.int64)
    crf = fit_crf(
        *_build_line_sequences(words, codes, shapes, feature_index),
        label_ids,
        len(labels),
        penalty,
    )
    return PersonalDataTagger(feature_index, labels, crf)


def find_personal_data(documents: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Add ``personal_data``: spans with a ``kind``, ``start`` and ``end`` in code points. Requires no shuffle.

    Includes every valid match of the :mod:`exact patterns <nearkin.llm.personal_patterns>`, flagged with
    ``by_pattern``, plus any tagger spans that those matches do not already cover. Spans are sorted by
    kind (email, ip, card, phone, then the others by name) and then by start.

    Null and empty texts have no spans. All input rows and columns are preserved.
    """
    return with_batch_columns(
        documents,
        lambda column: _find_spans(column, tagger),
        SPANS_SCHEMA,
        batch_bytes=2 << 20,
    )


def evaluate_tagger(labelled: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Compute precision and recall per ``kind`` for the spans the tagger adds, given held-out labelled texts.

    ``n_wanted`` counts labelled spans that no exact pattern covers, ``n_added`` spans added by the tagger, and
    ``n_right`` exact matches between the two. ``precision`` and ``recall`` are null when their denominator is zero.
    """
    covered_expr = "exists(personal_data, found -> found.by_pattern AND found.start <= span.start AND span.end <= found.end)"
    normalize_expr = "span -> struct(span.kind AS kind, int(span.start) AS start, int(span.end) AS end)"
    comparison = find_personal_data(
        labelled.dropna(subset=["spans"]), tagger
    ).selectExpr(
        f"transform(filter(spans, span -> NOT {covered_expr}), {normalize_expr}) AS wanted",
        f"transform(filter(personal_data, span -> NOT span.by_pattern), {normalize_expr}) AS added",
    )
    spans = comparison.withColumn("span", explode(array_union("wanted", "added")))
    is_expected, is_predicted = (
        array_contains(name, col("span")) for name in ("wanted", "added")
    )
    conditions = {
        "n_wanted": is_expected,
        "n_added": is_predicted,
        "n_right": is_expected & is_predicted,
    }
    counts = spans.groupBy("span.kind").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    metrics = {
        "precision": try_divide("n_right", "n_added"),
        "recall": try_divide("n_right", "n_wanted"),
    }
    return counts.withColumns(metrics)


def _split_labelled_lines(labelled: DataFrame, max_chars: int) -> DataFrame:
    """Split labelled texts into lines with line-relative spans, chunking long lines at spaces outside the spans."""
    chunk_pattern = re.compile(rf".{{1,{max_chars}}}(?![^ \n])|.{{{max_chars}}}")

    def split_text(text: str, spans: list[dict | None]) -> Iterator[dict]:
        spans, masked_chars = [
            span for span in spans if span and None not in span.values()
        ], list(text)
        for span in spans:
            masked_chars[span["start"] : span["end"]] = text[
                span["start"] : span["end"]
            ].replace(" ", "_")
        starts, ends = (
            np.array([span[key] for span in spans]) for key in ("start", "end")
        )
        for start, end in map(
            re.Match.span, chunk_pattern.finditer("".join(masked_chars))
        ):
            overlapping = (
                spans[i] for i in np.flatnonzero((starts < end) & (ends > start))
            )
            relative_spans = [
                span | {"start": span["start"] - start, "end": span["end"] - start}
                for span in overlapping
            ]
            yield {"text": text[start:end], "spans": relative_spans}

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line for row in batch.to_pylist() for line in split_text(**row)]
            yield pa.RecordBatch.from_pylist(lines, batch.schema)

    non_null = labelled.select("text", "spans").dropna()
    return non_null.mapInArrow(split_batches, non_null.schema)


def _find_spans(column: pa.Array, tagger: PersonalDataTagger) -> Columns:
    texts = TextBatch(column)
    kinds = list(dict.fromkeys([*PATTERN_KINDS, *(kind for kind, _ in tagger.labels)]))
    pattern_spans, tagger_spans = (
        np.array(
            [(kinds.index(kind), start, end) for kind, start, end in spans], np.int64
        ).reshape(-1, 3)
        for spans in (find_pattern_spans(texts.data), tagger.spans(texts))
    )
    merged_starts, merged_ends = merge_ranges(pattern_spans[:, 1], pattern_spans[:, 2])
    is_covered = (
        tagger_spans[:, 2]
        <= np.append(0, merged_ends)[
            np.searchsorted(merged_starts, tagger_spans[:, 1], "right")
        ]
    )
    kind_ids, starts, ends = np.concatenate(
        [pattern_spans, tagger_spans[~is_covered]]
    ).T
    rows = texts.rows_at(starts)
    order = np.lexsort([ends, starts, kind_ids, rows])
    spans = struct_array(
        kind=pa.array(kinds).take(kind_ids[order]),
        start=texts.offsets_at(starts[order]),
        end=texts.offsets_at(ends[order]),
        by_pattern=order < len(pattern_spans),
    )
    return {"personal_data": lists_by_row(spans, rows[order], len(texts))}


def _encode_shapes(words: WordSpans) -> tuple[np.ndarray, list[str]]:
    """Dictionary-encode word shapes, returning each word's code and the batch's distinct shapes."""
    data = words.texts.data

    def mark_checksum(match: re.Match) -> bytes:
        return (
            match[0].replace(b"d", b"c")
            if is_card(data[match.start() : match.end()], CARD_DIGITS)
            else match[0]
        )

    shape_bytes = np.frombuffer(
        LONG_NUMBER.sub(mark_checksum, data.translate(SHAPE_TABLE)), np.uint8
    )
    keep_mask = words.inside & (
        flag_run_starts(shape_bytes)
        | (shape_bytes == ord("d"))
        | (shape_bytes == ord("c"))
    )
    keep_mask[words.ends] = True
    collapsed = shape_bytes[np.flatnonzero(keep_mask)]
    codes, shapes = dictionary_encode(
        collapsed, np.append(0, np.flatnonzero(collapsed == ord(" ")) + 1)
    )
    return codes, [shape.decode().rstrip() for shape in shapes.to_pylist()]


def _shape_features(shape: str) -> set[str]:
    features = {"word", "checksum"} if "c" in shape else {"word"}
    shape = shape.replace("c", "d")
    stripped = shape.rstrip(TRAILING_PUNCTUATION.decode()) or shape
    short_shape = re.sub("d+", "d", stripped)
    features |= {
        f"digits {min(stripped.count('d'), 20)}",
        f"first {stripped[0]}",
        f"last {shape[-1]}",
    }
    features |= {f"has {character}" for character in stripped}
    return features | {
        f"shape {stripped[:24]}",
        f"outline {short_shape[:12]}",
        f"uses {''.join(sorted(set(stripped)))}",
    }


def _build_line_sequences(
    words: WordSpans,
    codes: np.ndarray,
    shapes: list[str],
    feature_index: dict[str, int],
) -> tuple[Sequences, np.ndarray]:
    """Build one sequence per line, and a feature matrix with one row per word type plus a final boundary row.

    Shapes with the same known features share a type, which keeps the matrix small even for random strings.
    """
    word_types = {}
    type_ids = [
        word_types.setdefault(
            frozenset(_shape_features(shape) & feature_index.keys()), len(word_types)
        )
        for shape in shapes
    ]
    features = np.zeros((len(word_types) + 1, len(feature_index)), np.float32)
    for row, names in zip(features, [*word_types, {BOUNDARY_FEATURE}], strict=True):
        row[[feature_index[name] for name in names]] = 1
    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(words.texts.array == ord("\n"))
    )
    return (
        Sequences(
            np.array(type_ids, np.int32)[codes],
            np.diff(line_ends, prepend=0),
            len(word_types),
        ),
        features,
    )
