"""Licence detection by template matching. A template's required words must match exactly."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadwright.llm.batches import Columns, add_text_features
from loadwright.llm.license_templates import TEMPLATES, Template
from loadwright.llm.texts import LETTER_OR_DIGIT, TextBatch, run_indices
from loadwright.llm.token_automata import mask_typographic_marks, compile_markup

MATCH_SCHEMA = "struct<first_word:bigint,last_word:bigint,label:string,confidence:double,as_written:boolean>"
FINDINGS_SCHEMA = f"n_words bigint, licenses array<{MATCH_SCHEMA}>"


def _size(strings: TextBatch, first: int, last: int) -> int:
    return int(strings.bounds[last + 1] - strings.bounds[first])


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add n_words and licenses, an array of all template matches in text order, including overlapping ones.

    A word is a run of ASCII letters, digits and non-ASCII characters, and word positions are zero-based. For
    matching, words are further split into tokens on curly quotes, typographic dashes and non-breaking spaces.
    as_written is true if the match contains none of these characters.

    A single vectorised pass finds the template anchors, and the automata run only at those positions, so long texts
    are cheap to scan in full. Null or empty texts have no words and no matches. Rows are scanned independently,
    regardless of id. Existing columns with the same names are overwritten, and empty input gives empty output.
    """
    vocabulary = {}
    automata_by_anchor = defaultdict(list)
    for template in templates:
        automaton = compile_markup(template.markup, vocabulary)
        automata_by_anchor[automaton.anchor].append(
            (automaton, template.label, template.confidence)
        )
    unknown_id = len(vocabulary)
    anchor_codes = [
        first * (unknown_id + 1) + second for first, second in automata_by_anchor
    ]

    def scan_batch(texts: TextBatch) -> Columns:
        words, word_bounds = texts.lower().words(LETTER_OR_DIGIT)
        tokens, token_bounds = TextBatch(
            np.frombuffer(mask_typographic_marks(words.data.tobytes()), np.uint8),
            words.bounds,
        ).words()
        token_to_word = run_indices(token_bounds)
        row_bounds = token_bounds[word_bounds]
        vocab_indices = pc.index_in(
            tokens.to_arrow(), pa.array(list(vocabulary), pa.large_binary())
        )
        token_ids = vocab_indices.fill_null(unknown_id).to_numpy().astype(np.int64)
        anchor_hits = np.flatnonzero(
            np.isin(token_ids[:-1] * (unknown_id + 1) + token_ids[1:], anchor_codes)
        )
        matches = [set() for _ in range(len(texts))]
        for hit, row in zip(
            anchor_hits, np.searchsorted(row_bounds, anchor_hits, "right") - 1
        ):
            row_token_ids = memoryview(token_ids[row_bounds[row] : row_bounds[row + 1]])
            for automaton, label, confidence in automata_by_anchor[
                token_ids[hit], token_ids[hit + 1]
            ]:
                if span := automaton.span(row_token_ids, int(hit - row_bounds[row])):
                    batch_span = row_bounds[row] + span
                    as_written = _size(tokens, *batch_span) == _size(
                        words, *token_to_word[batch_span]
                    )
                    matches[row].add(
                        (
                            *(token_to_word[batch_span] - word_bounds[row]),
                            label,
                            confidence,
                            as_written,
                        )
                    )
        return np.diff(word_bounds), list(map(sorted, matches))

    return add_text_features(docs, scan_batch, FINDINGS_SCHEMA)
