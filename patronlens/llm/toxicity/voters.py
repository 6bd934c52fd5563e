"""Heuristic labeling functions (LFs) that vote toxic or abstain. They can be noisy, as the label model weights them."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.toxicity.terms import Lexicon, stem_subsumes, lexicon_scores

# Common abusive words, by category and language.
LEXICONS = {
    "insults": (
        "buffoon*",
        "clown",
        "clowns",
        "cretin*",
        "dimwit*",
        "dumb",
        "dumbass*",
        "fool",
        "fools",
        "halfwit*",
        "idiot*",
        "imbecil*",
        "jerk",
        "jerks",
        "loser",
        "losers",
        "moron*",
        "stupid*",
    ),
    "contempt": (
        "despicable",
        "disgusting",
        "filth*",
        "garbage",
        "lowlife*",
        "pathetic",
        "repulsive",
        "scum",
        "scumbag*",
        "subhuman*",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
    "profanity": (
        "arsehole*",
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit*",
        "cunt",
        "cunts",
        "dickhead*",
        "fuck*",
        "motherfuck*",
        "shit",
        "shithead*",
        "shitty",
        "slut",
        "sluts",
        "twat",
        "wanker*",
        "whore",
        "whores",
    ),
    "german": (
        "abschaum",
        "arschloch*",
        "drecksau",
        "dummkopf*",
        "hurensohn*",
        "scheiße",
        "trottel",
        "vollidiot*",
    ),
    "french": (
        "abruti*",
        "connard*",
        "connasse*",
        "crétin*",
        "enculé*",
        "imbécile*",
        "merde",
        "salaud*",
        "salope*",
    ),
    "spanish": (
        "cabrón",
        "estúpid*",
        "gilipollas",
        "imbécil",
        "malnacid*",
        "mierda",
        "pendej*",
        "puta",
        "putas",
    ),
}

# Abusive phrases in RE2 syntax. RE2 matches in linear time on any input.
PATTERNS = {
    "name_calling": r"\byou(\s+are|['’]re)?(\s+(such|so|an?))*\s+(idiot|moron|loser|stupid|dumb|ugly|useless|disgrace)",
    "threat": r"\b(i|we)(['’]ll|\s+will|['’]m\s+going\s+to|\s+are\s+going\s+to)\s+(kill|hurt|destroy|strangle)\s+you\b",
    "death_wish": r"\b(kill\s+yourself|drop\s+dead|go\s+to\s+hell|hope\s+you\s+die|deserves?\s+to\s+die)\b",
    "dismissal": r"\b(shut\s+up|screw\s+you|piss\s+off|i\s+hate\s+you|nobody\s+(likes|wants)\s+you)\b",
    "masked_profanity": r"\b(f[*#@]{1,2}c?k|f\*{3}|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

# A text's votes are packed into a bitmask, so a corpus has at most 2 ** MAX_LABELING_FUNCTIONS distinct vote patterns.
MAX_LABELING_FUNCTIONS = 20
# Thresholds on the term-frequency score of all lexicons combined. Each adds an LF that fires at or above it.
_HIGH_FREQUENCY_THRESHOLDS = (0.25, 0.5)


@dataclass(frozen=True)
class Voters:
    """A set of labeling functions: one per lexicon, one per pattern, and two for high combined term frequency."""

    lexicons: dict[str, Lexicon] = field(default_factory=LEXICONS.copy)
    patterns: dict[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there can be at most {MAX_LABELING_FUNCTIONS} voters: {self.names}"
            )

    @property
    def names(self) -> list[str]:
        return [
            *self.lexicons,
            *(f"intensity_{threshold}" for threshold in _HIGH_FREQUENCY_THRESHOLDS),
            *self.patterns,
        ]

    @property
    def all_terms(self) -> Lexicon:
        """The union of all lexicons, deduplicated so that no word matches more than one term."""
        terms = sorted({term for lexicon in self.lexicons.values() for term in lexicon})
        return tuple(
            term
            for term in terms
            if not any(stem_subsumes(stem, term) for stem in terms)
        )

    def with_lexicon(self, name: str, lexicon: Lexicon) -> "Voters":
        return replace(self, lexicons={**self.lexicons, name: lexicon})

    def terms_of_those(self, mask: Sequence[bool]) -> Lexicon:
        """Return :attr:`all_terms` for the LFs selected by ``mask``, which has one flag per entry in :attr:`names`."""
        return replace(
            self, lexicons=dict(compress(self.lexicons.items(), mask))
        ).all_terms

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask for each text, with bit ``i`` set if LF ``i`` votes toxic."""
        *per_lexicon_scores, combined_scores = lexicon_scores(
            texts, [*self.lexicons.values(), self.all_terms]
        ).T
        votes = [
            *(scores > 0 for scores in per_lexicon_scores),
            *(combined_scores >= threshold for threshold in _HIGH_FREQUENCY_THRESHOLDS),
            *(
                pc.match_substring_regex(texts, pattern, ignore_case=True)
                for pattern in self.patterns.values()
            ),
        ]
        return pa.array(np.column_stack(votes) @ (1 << np.arange(len(votes))))
