"""Cheap, noisy labeling functions for toxic text. Each one either flags a text or abstains."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipledger.llm.terms import MAX_TERM_COUNT, TermCounts, TokenizedTexts

# A mined term must reach ``MIN_GAIN``. Its gain is its count in toxic examples that the lexicon does not cover yet,
# capped at ``MAX_TERM_COUNT`` per example, minus ``FALSE_ALARM_COST`` for each non-toxic example that contains it.
MIN_GAIN, FALSE_ALARM_COST = 5, 3
LEXICONS_PER_KIND = 3


@dataclass(frozen=True)
class Lexicon:
    """Flags texts that contain any of the terms: a lowercase word or bigram, or a 3 to 8 letter stem plus ``*``."""

    name: str
    terms: Sequence[str]


@dataclass(frozen=True)
class Pattern:
    """Flags texts that contain a case-insensitive match for an RE2 expression."""

    name: str
    expression: str


LabelingFunction = Lexicon | Pattern

# Common abusive words and phrases.
DEFAULT_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon(
        "name-calling",
        "clown cretin dimwit fool idiot idiots imbecile jerk loser losers moron morons".split(),
    ),
    Lexicon(
        "belittling",
        "brainless dumb idiotic moronic pathetic stupid useless worthless".split(),
    ),
    Lexicon(
        "contempt",
        "disgusting filth repulsive scum scumbag subhuman trash vermin vile".split(),
    ),
    Lexicon(
        "profanity",
        "asshole bastard bitch bitch* bullshit fuck fuck* shit shitty".split(),
    ),
    Lexicon("german", "abschaum arschloch dummkopf mistkerl trottel vollidiot".split()),
    Lexicon("french", "abruti connard connasse crétin imbécile salaud".split()),
    Lexicon("spanish", "cabrón escoria estúpid* gilipollas idiota imbécil".split()),
    Pattern(
        "personal attack",
        r"\byou('re| are) (such an?|nothing but|a waste of|a joke|a disgrace)\b",
    ),
    Pattern(
        "dismissal",
        r"\b(shut up|go to hell|drop dead|nobody (likes|wants) you|i hate you)\b",
    ),
    Pattern(
        "threat",
        r"\b((will|gonna|going to) (kill|hurt|beat) you|kill yourself|you deserve to die)\b",
    ),
    Pattern(
        "masked profanity",
        r"\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|stup[1!]d)",
    ),
)


def apply_labeling_functions(
    tokenized: TokenizedTexts, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a boolean matrix of flags with one row per text and one column per labeling function."""
    vocabulary = pa.array(
        {
            term
            for lf in labeling_functions
            if isinstance(lf, Lexicon)
            for term in lf.terms
        },
        pa.string(),
    )
    term_counts = tokenized.count(vocabulary)
    flags = np.zeros((len(tokenized.texts), len(labeling_functions)), bool)
    for index, lf in enumerate(labeling_functions):
        if isinstance(lf, Pattern):
            flags[:, index] = pc.match_substring_regex(
                tokenized.texts, lf.expression, ignore_case=True
            )
        else:
            in_lexicon = pc.is_in(vocabulary, pa.array(lf.terms, pa.string())).to_numpy(
                zero_copy_only=False
            )
            flags[term_counts.rows[in_lexicon[term_counts.terms]], index] = True
    return flags


def mine_lexicons(examples: TermCounts, is_toxic: np.ndarray) -> Iterator[Lexicon]:
    """Mine additional lexicons for the corpus's languages and slang from labelled examples.

    Each lexicon is a greedy set cover of the toxic examples, using whole words or stems not used by an earlier lexicon.
    """
    vocabulary = examples.vocabulary.tolist()
    capped_counts = np.minimum(examples.counts, MAX_TERM_COUNT)
    is_stem = np.array([term.endswith("*") for term in vocabulary], bool)
    costs = FALSE_ALARM_COST * np.bincount(
        examples.terms[~is_toxic[examples.rows]], minlength=len(vocabulary)
    )
    for kind, is_available in (("words", ~is_stem), ("stems", is_stem)):
        for index in range(LEXICONS_PER_KIND):
            selected_terms = []
            uncovered = np.flatnonzero(
                is_toxic[examples.rows] & is_available[examples.terms]
            )
            while len(uncovered):
                rows = examples.rows[uncovered]
                terms = examples.terms[uncovered]
                gains = (
                    np.bincount(terms, capped_counts[uncovered], len(vocabulary))
                    - costs
                )
                best = gains.argmax()
                if gains[best] < MIN_GAIN:
                    break
                selected_terms.append(vocabulary[best])
                is_available[best] = False
                uncovered = uncovered[~np.isin(rows, rows[terms == best])]
            if selected_terms:
                yield Lexicon(f"mined {kind} {index + 1}", selected_terms)
