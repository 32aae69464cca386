"""Compile templates with optional and replaceable regions into word-level automata.

The markup follows SPDX licence templates, except that a replaceable region is bounded by a word count::

    Licensed under <<beginOptional>>the terms of<<endOptional>> the licence of <<var;name="holder";words=1-8>>.

Matching ignores case and punctuation. All words outside these regions must appear, in order.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# UTF-8 for Latin-1 symbols (such as the no-break space) and General Punctuation (curly quotes, dashes, bullets).
TYPOGRAPHIC_MARK = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
REPLACEABLE = re.compile(r'var;name="[^"]*";words=(\d+)-(\d+)')
WILDCARD_WORD_ID = -1


@dataclass(frozen=True)
class Chain:
    """A linear NFA in which transition ``i`` leads from state ``i`` to ``i + 1``. State sets are bitmasks."""

    steps_of_word: dict[int, int]
    closures: list[int]

    @classmethod
    def build(
        cls, word_ids: list[int], epsilon_edges: Iterable[tuple[int, int]]
    ) -> "Chain":
        """Build the NFA. ``epsilon_edges`` are the (source, target) transitions that consume no word."""
        transition_masks = {}
        for state, word_id in enumerate(word_ids):
            transition_masks[word_id] = transition_masks.get(word_id, 0) | 1 << state
        closures = [1 << state for state in range(len(word_ids) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            closures[source] |= closures[target]
        return cls(transition_masks, closures)

    @property
    def most_words(self) -> int:
        return len(self.closures) - 1

    def _advance(self, states: int, word_id: int) -> int:
        pending = states & self.steps_of_word.get(word_id, 0)
        next_states = 0
        while pending:
            next_states |= self.closures[(pending & -pending).bit_length()]
            pending &= ~(next_states >> 1)
        return next_states

    def match(self, word_ids: Iterable[int]) -> int | None:
        """Return the length of the accepted prefix, or None. Literal words match greedily and wildcards lazily."""
        states = self.closures[0]
        accept_mask = 1 << self.most_words
        length = 0 if states & accept_mask else None
        for consumed, word_id in enumerate(word_ids, 1):
            literal_states = self._advance(states, word_id)
            if not (states := literal_states | self._advance(states, WILDCARD_WORD_ID)):
                break
            if (states if length is None else literal_states) & accept_mask:
                length = consumed
        return length


@dataclass(frozen=True)
class Automaton:
    """An anchor bigram of mandatory words to search for, with NFAs that match forward and backward from it."""

    anchor: tuple[int, int]
    forward: Chain
    backward: Chain

    def span(
        self, word_ids: memoryview | list[int], anchor_pos: int
    ) -> tuple[int, int] | None:
        """Return the first and last word positions of the match anchored at ``anchor_pos``, or None."""
        if (
            forward_length := self.forward.match(
                word_ids[anchor_pos : anchor_pos + self.forward.most_words]
            )
        ) is None:
            return None
        backward_length = self.backward.match(
            word_ids[max(anchor_pos - self.backward.most_words, 0) : anchor_pos][::-1]
        )
        return (
            None
            if backward_length is None
            else (anchor_pos - backward_length, anchor_pos + forward_length - 1)
        )


def mask_typographic_marks(text: bytes) -> bytes:
    """Replace each byte of a typographic mark with a space, preserving byte offsets."""
    return TYPOGRAPHIC_MARK.sub(lambda match: b" " * len(match[0]), text)


def _anchor_candidates(
    words: list[bytes | None], epsilon_edges: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield (length score, position) for each mandatory bigram. Longer words are rarer, so they make better anchors."""
    optional_positions = {
        position
        for source, target in epsilon_edges
        for position in range(source, target)
    }
    for position, (first, second) in enumerate(pairwise(words)):
        if first and second and optional_positions.isdisjoint((position, position + 1)):
            yield len(first) * len(second), position


def compile_markup(markup: str, vocabulary: dict[bytes, int]) -> Automaton:
    """Compile a template into an automaton over the word ids in ``vocabulary``, adding new words to it in place."""
    words, epsilon_edges, optional_starts = [], [], []
    for index, part in enumerate(TAG.split(markup)):
        if index % 2 == 0:
            words += WORD.findall(mask_typographic_marks(part.encode().lower()))
        elif part == "beginOptional":
            optional_starts.append(len(words))
        elif part == "endOptional" and optional_starts:
            epsilon_edges.append((optional_starts.pop(), len(words)))
        elif region := REPLACEABLE.fullmatch(part):
            min_end, max_end = (len(words) + int(bound) for bound in region.groups())
            epsilon_edges += [(state, max_end) for state in range(min_end, max_end)]
            words += [None] * (max_end - len(words))
        else:
            raise ValueError(f"unknown or unmatched tag <<{part}>>")
    if optional_starts:
        raise ValueError("an optional region is not closed")
    if not (anchors := list(_anchor_candidates(words, epsilon_edges))):
        raise ValueError("a template needs two mandatory words in a row")
    _, anchor_pos = max(anchors)
    word_ids = [
        vocabulary.setdefault(word, len(vocabulary)) if word else WILDCARD_WORD_ID
        for word in words
    ]
    return Automaton(
        (word_ids[anchor_pos], word_ids[anchor_pos + 1]),
        Chain.build(
            word_ids[anchor_pos:],
            [
                (source - anchor_pos, target - anchor_pos)
                for source, target in epsilon_edges
                if source > anchor_pos
            ],
        ),
        Chain.build(
            word_ids[:anchor_pos][::-1],
            [
                (anchor_pos - target, anchor_pos - source)
                for source, target in epsilon_edges
                if target <= anchor_pos
            ],
        ),
    )
