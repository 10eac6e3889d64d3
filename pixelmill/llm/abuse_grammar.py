"""A grammar of abusive clauses, as a composition of weighted finite-state transducers (Mohri, 1997).

Each transducer reads a word class and emits a word class with a weight. The threat and insult transducers emit
``ABUSE`` when their pattern matches; the target, negation and reported-speech transducers reweight it based on the
rest of the clause. They compose into one transducer that processes a text in a single pass.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(12)
(
    WORD,
    LINK,
    STRESS,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    END,
    ABUSE,
) = SYMBOLS

# English words and punctuation for each class. Insults in any language are also learned from labels.
LEXICON = {
    LINK: "a an the am is are was were be being been to that this it ever even at like",
    STRESS: "so such very really total totally complete completely absolute utter little all",
    INSULT: "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid vermin worthless",
    VIOLENCE: "kill murder stab shoot strangle torture lynch maim slaughter hurt",
    INTENT: "will i'll we'll shall gonna going should must want",
    TARGET: "you you're your yours yourself yourselves u he he's him she she's her they they're them everyone",
    NEGATION: "not no never nobody hardly isn't aren't wasn't weren't ain't don't doesn't didn't won't wouldn't can't",
    REPORT: "said says told tells called wrote claimed claims shouted yelled quoted reported alleged",
    QUOTE: '" “ ” „ « »',
    END: ". ! ? ; but however yet",
}

Rule = Callable[[Hashable, int], tuple[Hashable, int, float]]

_TARGET_WINDOW = 3
_MAX_QUOTE_TOKENS = 24


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with initial state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def from_rule(cls, rule: Rule, initial_state: Hashable) -> "Transducer":
        """Build a transducer by enumerating the reachable states and arcs of a (state, symbol) transition rule."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and multiplies their weights."""

        def rule(
            state: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule(rule, (0, 0))


def _threat_rule(state: str, symbol: int) -> tuple[str, int, float]:
    """Flag a violent verb only if its object is a person, weighting stated intent higher: "I will kill you"."""
    if symbol == TARGET and state in ("violent", "intently violent"):
        return "idle", ABUSE, 4.0 if state == "intently violent" else 2.0
    if symbol == VIOLENCE:
        return "intently violent" if state == "intent" else "violent", LINK, 1.0
    if symbol == INTENT:
        return "intent", LINK, 1.0
    return state if symbol in (LINK, STRESS, NEGATION) else "idle", symbol, 1.0


def _insult_rule(stressed: bool, symbol: int) -> tuple[bool, int, float]:
    """Flag an insult, weighting it higher after an intensifier or another insult: "such a stupid idiot"."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if stressed else 1.0
    if symbol == STRESS:
        return True, LINK, 1.0
    return stressed and symbol == LINK, symbol, 1.0


def _target_rule(reach: int, symbol: int) -> tuple[int, int, float]:
    """Double the weight of abuse shortly after a reference to a person in the same clause: "you are an idiot"."""
    weight = 2.0 if symbol == ABUSE and reach else 1.0
    next_state = {TARGET: _TARGET_WINDOW, END: 0, WORD: max(0, reach - 1)}.get(
        symbol, reach
    )
    return next_state, symbol, weight


def _negation_rule(negated: bool, symbol: int) -> tuple[bool, int, float]:
    """Downweight abuse negated across function words only: "is not an idiot". Double negatives cancel out."""
    weight = 0.1 if symbol == ABUSE and negated else 1.0
    return (
        not negated if symbol == NEGATION else negated and symbol in (LINK, ABUSE),
        symbol,
        weight,
    )


def _reported_speech_rule(
    state: tuple[bool, int], symbol: int
) -> tuple[tuple[bool, int], int, float]:
    """Downweight abuse after a reporting verb in the same clause, or inside a quotation of limited length."""
    is_reported, quote_tokens_left = state
    weight = 0.2 if symbol == ABUSE and (is_reported or quote_tokens_left) else 1.0
    if symbol == QUOTE:
        return (
            (False, 0) if quote_tokens_left else (is_reported, _MAX_QUOTE_TOKENS),
            symbol,
            weight,
        )
    return (
        (
            symbol == REPORT or is_reported and symbol != END,
            max(0, quote_tokens_left - 1),
        ),
        symbol,
        weight,
    )


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    rules = [
        (_threat_rule, "idle"),
        (_insult_rule, False),
        (_target_rule, 0),
        (_negation_rule, False),
        (_reported_speech_rule, (False, 0)),
    ]
    return reduce(
        Transducer.compose,
        [Transducer.from_rule(rule, initial_state) for rule, initial_state in rules],
    )
