"""Lexicon and regex labelling functions for toxicity. Each one votes or abstains, and may be noisy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.terms import TermSample, find_terms

# Common abusive English words, by category.
ABUSE_LEXICONS = {
    "insults": "clown cretin dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum subhuman trash vermin vile worthless".split(),
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking shit wanker".split(),
    "violence": "behead exterminate kill lynch murder slaughter strangle".split(),
}

# RE2 patterns for phrases and typing styles that indicate abuse or civility.
ABUSE_PATTERNS = {
    "personal_attack": r"(?i)\byou('re| are)( such| so| nothing but)( an?)? \pL",
    "dismissal": r"(?i)\b(drop dead|get lost|go to hell|kill yourself|nobody likes you|shut up)\b",
    "masked_word": r"\pL[*#$]{2,}\pL",
    "shouting": r"\b([A-Z]{2,}!* ){2}[A-Z]{2,}!",
}
CIVILITY_PATTERNS = {
    "courtesy": r"(?i)\b(best regards|i appreciate|thank you|you are welcome)\b"
}


@dataclass(frozen=True)
class LabellingFunctions:
    """One labelling function per lexicon and pattern, plus two across all lexicons: multiple matches and no match."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=ABUSE_LEXICONS.copy)
    abuse_patterns: Mapping[str, str] = field(default_factory=ABUSE_PATTERNS.copy)
    civility_patterns: Mapping[str, str] = field(default_factory=CIVILITY_PATTERNS.copy)

    @property
    def polarities(self) -> dict[str, int]:
        """The polarity of each labelling function, in the column order of `fire`: 1 for toxic, -1 for clean."""
        toxic_names = [*self.lexicons, *self.abuse_patterns, "several_terms"]
        return dict.fromkeys(toxic_names, 1) | dict.fromkeys(
            [*self.civility_patterns, "no_term"], -1
        )

    @property
    def terms(self) -> list[str]:
        return sorted(set().union(*self.lexicons.values()))

    def fire(self, texts: pa.StringArray) -> np.ndarray:
        """Return a boolean matrix of which labelling functions (columns) vote on which texts (rows)."""
        text_ids, term_ids, terms = find_terms(texts, pa.array(self.terms, pa.string()))

        def count_terms(term_mask: pa.BooleanArray) -> np.ndarray:
            return np.bincount(
                text_ids[term_mask.to_numpy(zero_copy_only=False)[term_ids]],
                minlength=len(texts),
            )

        def match(patterns: Mapping[str, str]) -> list[np.ndarray]:
            return [
                np.asarray(pc.match_substring_regex(texts, pattern))
                for pattern in patterns.values()
            ]

        lexicon_hits = [
            count_terms(pc.is_in(terms, pa.array(words, pa.string()))) > 0
            for words in self.lexicons.values()
        ]
        is_stem = pc.ends_with(terms, "*")
        term_counts = np.maximum(count_terms(is_stem), count_terms(pc.invert(is_stem)))
        toxic = [*lexicon_hits, *match(self.abuse_patterns), term_counts > 1]
        clean = [*match(self.civility_patterns), term_counts == 0]
        return np.stack(toxic + clean, axis=1)


def learn_lexicons(sample: TermSample) -> dict[str, list[str]]:
    """Learn a word lexicon and a stem lexicon from the labelled `sample`, regardless of its languages."""
    is_stem = np.array([term.endswith("*") for term in sample.terms], bool)
    return {
        "learned_words": _select_covering_terms(sample, ~is_stem),
        "learned_stems": _select_covering_terms(sample, is_stem),
    }


def _select_covering_terms(sample: TermSample, candidate_mask: np.ndarray) -> list[str]:
    """Select terms by greedy set cover of the toxic texts, penalizing false positives.

    Benign words in a heavily duplicated toxic text look as predictive as its abusive terms, but add no coverage
    once those terms are selected.
    """
    is_toxic = sample.labels[sample.text] > 0.5
    false_positives = np.bincount(sample.term[~is_toxic], minlength=len(candidate_mask))
    pair_mask = is_toxic & candidate_mask[sample.term]
    text_ids = sample.text[pair_mask]
    term_ids = sample.term[pair_mask]
    selected = []
    while len(term_ids):
        gains = np.bincount(term_ids, minlength=len(candidate_mask)) - false_positives
        best_term_id = gains.argmax()
        if gains[best_term_id] < 1:
            break
        selected.append(sample.terms[best_term_id])
        uncovered = ~np.isin(text_ids, text_ids[term_ids == best_term_id])
        text_ids = text_ids[uncovered]
        term_ids = term_ids[uncovered]
    return selected
