"""A pattern grammar for toxic clauses, composed from five small transducers over word classes.

The insult and threat transducers rewrite their matches as attack symbols. The target, negation and
reported-speech transducers add weights for the surrounding clause. A clause without an attack has no weight.
"""

from collections.abc import Iterable
from functools import reduce

from docketry.llm.transducers import Arc, Transducer

SYMBOLS = range(14)
(
    OTHER,
    FILLER,
    INSULT,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    NEWLINE,
    *ATTACKS,
) = SYMBOLS
ATTACK, AIMED_ATTACK = ATTACKS
CLAUSE_ENDS = (STOP, NEWLINE)
# Number of words in the scope of an intent word or negator, excluding fillers.
SCOPE_WORDS = 3

# Seed words for each class in English, German, French and Spanish. Training adds and removes insults.
WORD_CLASSES = {
    INSULT: """
        asshole assholes bastard bastards bitch clown clowns coward cretin disgusting dumb dumbass fool fools idiot
        idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dumm dummkopf erbärmlich idioten trottel versager widerlich
        abruti connard connasse crétin imbécile minable ordure salaud stupide
        asqueroso basura cabrón escoria estúpida estúpido gilipollas idiota imbécil patético
    """,
    INTENT: """
        deserve deserves going gonna i'd i'll must shall should wanna want we'll will
        sollte solltest werde werden
        allons devrait vais veux
        deberías quiero vamos voy
    """,
    VIOLENCE: """
        behead hurt kill lynch murder punch rape shoot slaughter stab strangle torture
        abstechen erschießen erwürgen töten umbringen
        buter égorger étrangler frapper tuer
        apuñalar estrangular matar matarte
    """,
    TARGET: """
        he he's her him she she's them they they're you you're your yours yourself yourselves
        dein deine dich dir du euch ihr
        te toi tu vous
        eres sois tú usted ustedes vosotros
    """,
    NEGATOR: """
        ain't aren't don't hardly isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie niemals
        jamais pas
        jamás nunca
    """,
    REPORT: """
        accused alleged called claimed claims quoted reported said says shouted told wrote
        behauptete nannte sagte schrieb
        déclaré dit écrit traité
        afirmó dijo escribió llamó
    """,
    FILLER: "a an am are be is really so such the to very ein eine bist ist un une es est una",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", :",
    STOP: ". ! ? ; but aber mais pero",
}

# Prior log-odds that a clause is toxic. An untargeted insult is ambiguous; a targeted one is likely toxic.
PRIOR_WEIGHTS = {
    "insult": 0.0,
    "further_insult": 1.5,
    "threat": 0.0,
    "target": 2.0,
    "negation": -4.0,
    "reported": -3.5,
}


def seed_lexicon() -> dict[str, int]:
    return {
        word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
    } | {"\n": NEWLINE}


def compile_grammar() -> Transducer:
    stages = (
        (0, _insult_transition),
        ((0, False, False), _threat_transition),
        ((False, False), _target_transition),
    )
    stages += (
        ((0, None), _negation_transition),
        ((False, False, None), _reported_speech_transition),
    )
    return reduce(
        Transducer.compose,
        (
            Transducer.explore(start, len(SYMBOLS), transition)
            for start, transition in stages
        ),
    )


def match_clauses(grammar: Transducer, symbols: Iterable[int]) -> list[str]:
    """Return the weight names on the path of each clause that contains an attack, joined by `+`."""
    clauses, weights = [], ()
    for arc in grammar.path([*symbols, NEWLINE]):
        weights += arc.weights
        if weights and arc.output in CLAUSE_ENDS:
            clauses.append("+".join(weights))
            weights = ()
    return clauses


def _insult_transition(seen: int, symbol: int) -> Arc:
    """Rewrite insults as attacks. Only the first two insults in a clause add a weight."""
    if symbol == INSULT:
        return Arc(
            min(seen + 1, 2), ATTACK, ("insult", "further_insult")[seen : seen + 1]
        )
    return Arc(0 if symbol in CLAUSE_ENDS else seen, symbol)


def _threat_transition(state: tuple[int, bool, bool], symbol: int) -> Arc:
    """Emit an attack for a violent verb with intent ("will hurt") or a person as its object ("kill yourself")."""
    intent_scope, after_violence, matched = state
    if symbol in CLAUSE_ENDS:
        return Arc((0, False, False), symbol)
    if symbol == VIOLENCE and intent_scope:
        return Arc((0, False, True), ATTACK, () if matched else ("threat",))
    if symbol == TARGET and after_violence:
        return Arc((0, False, True), AIMED_ATTACK, () if matched else ("threat",))
    return Arc(
        (_update_scope(intent_scope, symbol, INTENT), symbol == VIOLENCE, matched),
        symbol,
    )


def _target_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Add the `target` weight if a clause contains an attack and refers to a person."""
    has_attack, has_target = state
    if symbol in CLAUSE_ENDS:
        return Arc(
            (False, False), symbol, ("target",) if has_attack and has_target else ()
        )
    return Arc(
        (
            has_attack or symbol in ATTACKS,
            has_target or symbol in (TARGET, AIMED_ATTACK),
        ),
        symbol,
    )


def _negation_transition(state: tuple[int, bool | None], symbol: int) -> Arc:
    """Add the `negation` weight if every attack in a clause is within the scope of a negator."""
    scope, all_negated = state
    if symbol in CLAUSE_ENDS:
        return Arc((0, None), symbol, ("negation",) if all_negated else ())
    if symbol in ATTACKS:
        return Arc((scope, all_negated is not False and scope > 0), symbol)
    return Arc((_update_scope(scope, symbol, NEGATOR), all_negated), symbol)


def _reported_speech_transition(
    state: tuple[bool, bool, bool | None], symbol: int
) -> Arc:
    """Add the `reported` weight if every attack in a clause is quoted or follows a reporting verb.

    A newline closes any open quote.
    """
    in_quote, after_reporting_verb, all_reported = state
    if symbol in CLAUSE_ENDS:
        return Arc(
            (in_quote and symbol != NEWLINE, False, None),
            symbol,
            ("reported",) if all_reported else (),
        )
    if symbol in ATTACKS:
        all_reported = all_reported is not False and (in_quote or after_reporting_verb)
    return Arc(
        (
            in_quote != (symbol == QUOTE),
            after_reporting_verb or symbol == REPORT,
            all_reported,
        ),
        symbol,
    )


def _update_scope(words_left: int, symbol: int, trigger: int) -> int:
    if symbol == trigger:
        return SCOPE_WORDS
    return 0 if symbol == PAUSE else max(words_left - (symbol != FILLER), 0)
