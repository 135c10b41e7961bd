"""Weighted grammar for scoring the toxicity of a clause, composed of five transducers.

Each path through a clause selects one word as its offence. The insult and threat transducers
generate the candidates, and the target, negation and reported-speech transducers weight them by
context. There is one path per offence, and a factor below 1 means that its context mitigates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from stowline.llm.transducers import Acceptor, Arc, Transducer

# The input alphabet, and the two internal offence symbols passed between transducers.
INPUTS = WORD, INSULT, HARM, INTENT, PERSON, NOT, PAUSE, SAY, QUOTE = range(9)
OFFENCES = ABUSE, MENACE = 9, 10

# Built-in lexicon for English, German, French and Spanish. Additional insults are learned.
WORD_CLASSES = {
    INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron
        morons scumbag stupid arschloch dummkopf trottel abruti connard crétin imbécile estúpido
        gilipollas idiota imbécil""",
    HARM: """beat destroy hurt kill murder punch shoot stab strangle töten umbringen verprügeln
        frapper tuer golpear matar""",
    INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    PERSON: """he he's her him she she's them they they're you you're your yourself dich dir du
        euch ihr toi tu vous eres te tú usted""",
    NOT: """ain't aren't can't didn't don't isn't never no not wasn't weren't won't wouldn't kein
        keine nicht nie jamais pas nunca""",
    PAUSE: "although but however aber sondern mais pero sino",
    SAY: """called claimed quoted reported said says told wrote nannte sagte schrieb dit écrit dijo
        escribió llamó""",
}

# Context window sizes in words: one for intent, person and negation words, one for reporting verbs.
REACH, REPORT_REACH = 4, 8
# Limits on a trailing attribution tag such as ", the man said" or ", said Ann": the maximum number
# of words in total, and after the verb.
TAG_WORDS, WORDS_AFTER_VERB = 3, 1

# Context multipliers applied to the weight of an offence.
NO_INTENT_WEIGHT = 0.2
TARGETED_WEIGHT = 2.0
UNTARGETED_WEIGHTS = {ABUSE: 1.0, MENACE: 0.2}
NEGATED_WEIGHT = 0.15
REPORTED_SPEECH_WEIGHT = 0.25


def _mark_insult(picked: bool, symbol: int) -> Iterator[Arc]:
    """Rewrite ``INSULT`` as ``ABUSE``, at most once per path."""
    if symbol != INSULT:
        yield symbol, picked, 1.0
    elif not picked:
        yield ABUSE, True, 1.0


def _threat_arcs(intent: int | None, symbol: int) -> Iterator[Arc]:
    """Optionally select a ``HARM`` verb as the offence, at full weight after an intent word.

    ``intent`` is the remaining intent window, or None once the path has selected an offence.
    """
    if intent is None:
        if symbol != ABUSE:
            yield symbol, None, 1.0
    elif symbol == ABUSE:
        yield symbol, None, 1.0
    else:
        yield symbol, REACH if symbol == INTENT else max(intent - 1, 0), 1.0
        if symbol == HARM:
            yield MENACE, None, 1.0 if intent else NO_INTENT_WEIGHT


def _target_arcs(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
    """Upweight an offence near a reference to a person.

    The state holds the last person or offence symbol and its remaining window.
    """
    last_seen, remaining = state
    if symbol in OFFENCES:
        if last_seen == PERSON:
            yield symbol, (WORD, 0), TARGETED_WEIGHT
        else:
            yield symbol, (symbol, REACH), UNTARGETED_WEIGHTS[symbol]
    elif symbol == PERSON:
        yield symbol, (PERSON, REACH), (
            TARGETED_WEIGHT / UNTARGETED_WEIGHTS[last_seen]
            if last_seen in OFFENCES
            else 1.0
        )
    else:
        yield symbol, (last_seen, remaining - 1) if remaining > 1 else (WORD, 0), 1.0


def _negation_arcs(left: int, symbol: int) -> Iterator[Arc]:
    """Downweight an offence in a negation window. A pause or second negation ends the window."""
    if symbol in OFFENCES:
        yield symbol, 0, NEGATED_WEIGHT if left else 1.0
    elif symbol == NOT:
        yield symbol, 0 if left else REACH, 1.0
    else:
        yield symbol, 0 if symbol == PAUSE else max(left - 1, 0), 1.0


class _ReportedSpeechState(NamedTuple):
    """State of the reported-speech transducer.

    ``left`` is the remaining window of a reporting verb or, after an unreported offence, of an
    attribution tag.
    """

    left: int = 0
    quoted: bool = False
    unreported: bool = False
    has_tag: bool = False


def _reported_speech_arcs(state: _ReportedSpeechState, symbol: int) -> Iterator[Arc]:
    """Downweight an offence after a reporting verb, inside quotes, or before an attribution tag."""
    remaining = max(state.left - 1, 0)
    if symbol in OFFENCES:
        is_reported = bool(state.left or state.quoted)
        yield symbol, _ReportedSpeechState(unreported=not is_reported), (
            REPORTED_SPEECH_WEIGHT if is_reported else 1.0
        )
    elif not state.unreported:
        window = REPORT_REACH if symbol == SAY else remaining
        yield symbol, _ReportedSpeechState(
            window, state.quoted != (symbol == QUOTE)
        ), 1.0
    elif symbol == PAUSE:
        yield symbol, state._replace(left=TAG_WORDS, has_tag=False), 1.0
    elif symbol == SAY and state.left:
        yield symbol, state._replace(
            left=min(remaining, WORDS_AFTER_VERB), has_tag=True
        ), 1.0
    else:
        yield symbol, state._replace(
            left=remaining, has_tag=state.has_tag and state.left > 0
        ), 1.0


def build_clause_grammar() -> Acceptor:
    """Compose and compile the grammar, which accepts the paths that select exactly one offence."""
    return (
        Transducer(False, _mark_insult)
        .then(Transducer(0, _threat_arcs, lambda intent: float(intent is None)))
        .then(Transducer((WORD, 0), _target_arcs))
        .then(Transducer(0, _negation_arcs))
        .then(
            Transducer(
                _ReportedSpeechState(),
                _reported_speech_arcs,
                lambda state: REPORTED_SPEECH_WEIGHT if state.has_tag else 1.0,
            )
        )
        .compile(len(INPUTS))
    )
