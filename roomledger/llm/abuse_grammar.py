"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to symbols, which pass through a cascade of five transducers composed into one.
The negation and reported speech transducers suppress hostile symbols in their scope, the threat and
insult transducers score the rest, and the target transducer adds weight for abuse directed at a person.
A sixth transducer runs first, from right to left, to detect quotations followed by a reporting verb.
"""

from __future__ import annotations

from functools import reduce

from roomledger.llm.transducers import Transducer

# Built-in lexicon, keyed by symbol. Covers English and the most common German, French and Spanish words.
# "rude" words also have benign uses. A "slur" is a word that labelled examples show to be strongly predictive.
# "intent" is attributed to the speaker only with a first-person subject, whereas "resolve" always is.
LEXICON = {
    "insult": """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum
        scumbag arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud gilipollas idiota
        imbécil pendejo""",
    "rude": """clown disgusting dumb fool garbage pathetic stupid trash ugly useless vermin worthless dumm
        erbärmlich wertlos débile minable stupide asqueroso estúpido inútil patético""",
    "violence": """choke hurt kill murder punch shoot slaughter stab strangle torture erschießen töten umbringen
        frapper tuer golpear matar""",
    "speaker": "i i'm i've we we're we've ich wir je nous yo",
    "intent": "going gonna shall want wanna will werden",
    "resolve": "i'd i'll should we'll werde allons vais vamos voy",
    "target": "u you you're yourself yourselves bist dich dir euch te toi tu vous eres tú usted",
    "owner": "your dein deine deinen ta tes ton votre tus",
    "kin": """brother child children daughter face family father husband kids mother parents sister son wife familie
        kinder mutter enfants famille mère familia hijos madre""",
    "negation": """ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie jamais pas nunca""",
    "report": """according alleged called claimed claims quoted reported said says shouted testified told wrote
        yelled nannte sagte schrieb disait dit écrit dijo escribió llamó""",
    "filler": """a absolute all am an are be being bloody complete damn entire ever fucking go is just really so such
        the think to total utter very was were whole ein eine un une una""",
    "contrast": "but aber mais pero",
    "quote": '" “ ” „ « »',
    "pause": ", :",
    "stop": ". ! ? ;",
}
# Multi-word phrases treated as one token, mapped to symbols. "no" before an English pronoun is not a negation.
IDIOMS = {
    "no i": "speaker",
    "no i'll": "resolve",
    "no i'm": "speaker",
    "no you": "target",
    "no you're": "target",
    "not just": "filler",
    "not only": "filler",
    "nothing but": "filler",
    "shoot you a": "word",
    "shoot you an": "word",
    "shoot yourself in the foot": "word",
}
SYMBOLS = (*LEXICON, "word", "slur", "threat", "mention")

# Weight that each matched pattern adds to its clause. A total of about 1.2 gives a score of 0.7.
INSULT_WEIGHTS = {"slur": 1.4, "insult": 0.9, "rude": 0.45}
THREAT_WEIGHT = 1.5
TARGET_WEIGHT = 1.0
MENTION_WEIGHT = 0.1

# Maximum number of words between a quotation and the reporting verb that follows it.
SUBJECT_WORDS = 3

_HOSTILE_SYMBOLS = (*INSULT_WEIGHTS, "violence")


def negation(in_scope: bool | None, symbol: str) -> tuple[str, float, bool | None]:
    """Suppress hostile symbols after a negation, up to the next content word, e.g. "you are not an idiot"."""
    if in_scope and symbol in _HOSTILE_SYMBOLS:
        return "word", 0.0, True
    scope_continues = in_scope and symbol in (
        "filler",
        "speaker",
        "intent",
        "resolve",
        "target",
        "owner",
        "kin",
    )
    return symbol, 0.0, (symbol == "negation" or scope_continues) or None


def reported_speech(state: str | None, symbol: str) -> tuple[str, float, str | None]:
    """Relabel hostile symbols as mentions after a reporting verb, until its clause or quotation ends.

    First-person reports such as "I said" repeat the abuse, so they are not suppressed. Outside a
    quotation, text after "but" is attributed to the speaker again.
    """
    if state == "speaking":
        return symbol, 0.0, None
    if state and symbol in _HOSTILE_SYMBOLS:
        return "mention", MENTION_WEIGHT, state
    transitions = {
        (None, "speaker"): "speaking",
        (None, "report"): "reporting",
        ("reporting", "stop"): None,
        ("reporting", "contrast"): None,
        ("reporting", "quote"): "quoting",
        ("quoting", "quote"): None,
    }
    return symbol, 0.0, transitions.get((state, symbol), state)


def attribution(
    state: str | int | None, symbol: str
) -> tuple[str, float, str | int | None]:
    """Relabel hostile symbols as mentions in a quotation followed by an attribution such as "she said".

    Runs from right to left. An integer state counts the words read since the reporting verb.
    """
    if state == "attributed" and symbol in _HOSTILE_SYMBOLS:
        return "mention", MENTION_WEIGHT, state
    if state in ("attributed", "unattributed"):
        return symbol, 0.0, None if symbol == "quote" else state
    if symbol == "quote":
        return symbol, 0.0, "unattributed" if state is None else "attributed"
    if (
        state is not None
        and state < SUBJECT_WORDS
        and symbol in ("word", "filler", "owner", "kin")
    ):
        return symbol, 0.0, state + 1
    return symbol, 0.0, {"report": 0, "pause": state}.get(symbol)


def threat(state: str | None, symbol: str) -> tuple[str, float, str | None]:
    """Matches violence that the speaker intends or commands against a person or their kin: "I will hurt you".

    A warning has another subject: "smoking will kill you". The start state is the start of a clause.
    The person may also precede the verb, as in German and French.
    """
    if (state, symbol) in (
        ("violent", "target"),
        ("owning", "kin"),
        ("aimed", "violence"),
    ):
        return "threat", THREAT_WEIGHT, "idle"
    default_transitions = dict(
        stop=None,
        pause=None,
        quote=None,
        filler=state,
        speaker="speaking",
        resolve="intending",
    )
    transitions = {
        (None, "intent"): "intending",
        (None, "violence"): "violent",
        ("speaking", "intent"): "intending",
        ("speaking", "violence"): "violent",
        ("intending", "intent"): "intending",
        ("intending", "speaker"): "intending",
        ("intending", "violence"): "violent",
        ("intending", "target"): "aimed",
        ("violent", "owner"): "owning",
    }
    return (
        symbol,
        0.0,
        transitions.get((state, symbol), default_transitions.get(symbol, "idle")),
    )


def insult(seen: bool | None, symbol: str) -> tuple[str, float, bool | None]:
    """Score insulting words. Subsequent rude words in the same clause are intensifiers and get half weight."""
    if symbol in INSULT_WEIGHTS:
        return (
            "insult",
            INSULT_WEIGHTS[symbol] / (2 if seen and symbol == "rude" else 1),
            True,
        )
    return symbol, 0.0, None if symbol == "stop" else seen


def target(state: str | None, symbol: str) -> tuple[str, float, str | None]:
    """Add weight to threats and to insults separated from a target only by filler, e.g. "you are such a clown".

    A person's relatives also count as targets, but their possessions do not, e.g. "empty your trash".
    """
    if symbol == "threat" or (state == "target" and symbol == "insult"):
        return symbol, TARGET_WEIGHT, None
    if (state, symbol) == ("owner", "kin"):
        return symbol, 0.0, "target"
    return (
        symbol,
        0.0,
        {"filler": state, "target": "target", "owner": "owner"}.get(symbol),
    )


def build_backward_grammar() -> Transducer:
    """Build the right-to-left transducer that preprocesses a line's symbols for the ``build_grammar`` cascade."""
    return Transducer(SYMBOLS, attribution)


def build_grammar() -> Transducer:
    """Compose the cascade into a single transducer that needs one lookup per token."""
    cascade = (
        Transducer(SYMBOLS, rule)
        for rule in (negation, reported_speech, threat, insult, target)
    )
    return reduce(Transducer.compose, cascade)
