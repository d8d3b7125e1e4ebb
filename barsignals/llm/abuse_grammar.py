"""A grammar for scoring abusive clauses, composed from five weighted finite-state transducers.

The input is a clause encoded as a sequence of word classes. Negation and reported speech suppress the
insults and threats in their scope, the insult and threat rules score the rest, and a nearby target
increases the score. Weights are in nats: a total of w corresponds to a probability of ``1 - exp(-w)``.
"""

from barsignals.llm.transducers import ANY_SYMBOL, COPY_SYMBOL, Transducer

# Weight of an untargeted, unsuppressed insult: one stays below the toxicity threshold, two exceed it.
BASE_INSULT_WEIGHT = 0.75

# Vocabulary for each word class in English, German, French and Spanish.
WORD_CLASSES = {
    "insult": """
        asshole bastard bitch clown coward cretin disgusting dumb dumbass fool idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless
        abschaum arschloch dumm dummkopf trottel versager
        abruti connard crétin imbécile ordure salaud
        cabrón estúpido gilipollas idiota imbécil pendejo""",
    "threat": "beat destroy hurt kill murder punch shoot stab strangle töten umbringen frapper tuer golpear matar",
    "intent": "i'll we'll gonna going shall should will werde werden allons vais vamos voy",
    "target": "you you're your yourself dich dir du euch te toi tu vous eres tú usted",
    "negation": "aren't don't isn't never no nor not won't wouldn't kein keine nicht nie jamais pas nunca",
    "report": "called claimed quoted said says told wrote nannte sagte schrieb dit écrit dijo escribió llamó",
    "speaker": "i i've we we've ich wir j'ai je nous nosotros yo",
    "contrast": "but however aber sondern mais pero sino",
    "filler": """
        a absolute an are be believe bloody complete damn ever fucking is or really so such think to total utter very
        bist ein eine ist es est un una une""",
    "pause": ",",
    "quote": '" “ ” „ « »',
}

NEGATION = [
    (ANY_SYMBOL, "negation", "denying", COPY_SYMBOL, 0.0),
    ("denying", "insult threat", COPY_SYMBOL, "word", 0.0),
    ("denying", "filler intent target", COPY_SYMBOL, COPY_SYMBOL, 0.0),
    (ANY_SYMBOL, "pause", "start", "filler", 0.0),
    (ANY_SYMBOL, ANY_SYMBOL, "start", COPY_SYMBOL, 0.0),
]

# First-person reports ("I said ...") are attributed to the speaker and are not suppressed.
REPORTED_SPEECH = [
    ("quoting", "quote", "start", COPY_SYMBOL, 0.0),
    (ANY_SYMBOL, "quote", "quoting", COPY_SYMBOL, 0.0),
    ("start speaking", "speaker", "speaking", COPY_SYMBOL, 0.0),
    ("speaking", ANY_SYMBOL, "start", COPY_SYMBOL, 0.0),
    ("start", "report", "reporting", COPY_SYMBOL, 0.0),
    ("reporting", "contrast", "start", COPY_SYMBOL, 0.0),
    ("quoting reporting", "insult threat", COPY_SYMBOL, "word", 0.0),
]

INSULT = [
    ("insulting", "insult", COPY_SYMBOL, "abuse", BASE_INSULT_WEIGHT + 0.25),
    (ANY_SYMBOL, "insult", "insulting", "abuse", BASE_INSULT_WEIGHT),
    (ANY_SYMBOL, ANY_SYMBOL, "start", COPY_SYMBOL, 0.0),
]

THREAT = [
    (ANY_SYMBOL, "intent", "intending", COPY_SYMBOL, 0.0),
    ("intending", "threat", "start", "abuse", 0.4),
    ("intending", "filler target", COPY_SYMBOL, COPY_SYMBOL, 0.0),
    (ANY_SYMBOL, "threat", "start", "abuse", 0.0),
    (ANY_SYMBOL, ANY_SYMBOL, "start", COPY_SYMBOL, 0.0),
]

TARGET = [
    ("addressing", "abuse", "start", COPY_SYMBOL, 1.0),
    ("abusing", "target", "start", COPY_SYMBOL, 1.0),
    (ANY_SYMBOL, "target", "addressing", COPY_SYMBOL, 0.0),
    (ANY_SYMBOL, "abuse", "abusing", COPY_SYMBOL, 0.0),
    (ANY_SYMBOL, "filler", COPY_SYMBOL, COPY_SYMBOL, 0.0),
    (ANY_SYMBOL, ANY_SYMBOL, "start", COPY_SYMBOL, 0.0),
]


def build_clause_transducer() -> Transducer:
    """Build the composed transducer. Its inputs are the ``WORD_CLASSES`` keys, plus ``word`` for other tokens."""
    grammar = Transducer.from_rules([*WORD_CLASSES, "word"], NEGATION)
    for rules in (REPORTED_SPEECH, INSULT, THREAT, TARGET):
        grammar = grammar.compose(Transducer.from_rules(grammar.outputs, rules))
    return grammar
