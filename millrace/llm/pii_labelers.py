"""PII candidate span extraction, and the regex, gazetteer and context labelers that vote on each span.

All logic is built from Spark SQL expressions. A vote is 1 for PII, -1 for not PII, and 0 to abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.columns import evaluate_once, running

LABELERS = (
    "regex_shape",
    "regex_check",
    "gazetteer",
    "context_cue",
    "context_boundary",
)
SPAN_FEATURES = (
    "long",
    "has_digits",
    "has_letters",
    "has_spaces",
    "mixed_case",
    "assigned",
)
_CONTEXT_CHARS = 32

# Gazetteers, written as regex alternations.
_GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Bob|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|"
    "Fatima|François|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Jürgen|Klaus|Laura|"
    "Linda|Luis|Manuel|Maria|María|Marie|Mary|Michael|Michel|Mohammed|Nathalie|Patricia|Paul|Peter|Petra|Philippe|"
    "Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
_SURNAME_STOPWORDS = "Avenue|Bank|Church|College|Company|Foundation|Hospital|Hotel|License|Park|Road|Street|University"
_EMAIL_TLDS = "com|de|edu|es|eu|fr|gov|io|net|org|uk"
_ROLE_MAILBOXES = (
    "abuse|admin|contact|help|info|no-?reply|postmaster|sales|support|webmaster"
)
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6[0245]"
_CALLING_CODES = "1|33|34|39|41|43|44|49|52|55|61|81|86|91"
_IBAN_COUNTRIES = "AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE"
_KEY_PREFIXES = "AIza|AKIA|eyJ|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"
_STREET_WORDS = "Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|Street"
# Context words indicating that the following number or code is not PII.
_NON_PII_CUES = "build|checksum|commit|digest|invoice|isbn|md5|order|release|revision|section|serial|sha[0-9]*|version"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda span: F.length(_extract_digits(span)).between(min_digits, max_digits)


def _passes_luhn(span: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(span)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiFinder:
    """A detection rule for one `kind` of PII, with the configuration for its labelers.

    Candidates are the leftmost, non-overlapping matches of `pattern` that pass the `plausible` filter. If the
    finder is `certain`, candidates that pass its `check` count as PII regardless of the votes. `shape` matches the
    standard format, `known` and `public` are positive and negative gazetteers, and `cues` are context words that
    typically precede a match.
    """

    kind: str
    pattern: str
    cues: str
    shape: str | None = None
    known: str | None = None
    public: str | None = None
    plausible: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None
    certain: bool = False


_EMAIL_CUES = "contact|correo|courriel|e-?mail|kontakt|mailto|write"
_PHONE_CUES = "call|fax|mobile?|móvil|phone|t[eé]l|telefon|teléfono|téléphone"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs of one character.
FINDERS = (
    PiiFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CUES,
        shape=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,}",
        known=rf"(?i)\.(?:{_EMAIL_TLDS})$",
        public=rf"(?i)^(?:{_ROLE_MAILBOXES})@",
        certain=True,
    ),
    PiiFinder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="addr|address|adresse|client|dirección|host|ip|server",
        shape=r"[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        public=r"^(?:0|127|255)\.",
        check=lambda span: span.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        certain=True,
    ),
    PiiFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="amex|card|carte|credit|karte|kreditkarte|mastercard|tarjeta|visa",
        shape=r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        known=f"^(?:{_CARD_ISSUERS})",
        plausible=_digit_count_validator(12, 19),
        check=_passes_luhn,
        certain=True,
    ),
    PiiFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        shape=r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]{1,10}+){1,5}",
        known=rf"^\+(?:{_CALLING_CODES})",
        plausible=_digit_count_validator(7, 19),
        check=_digit_count_validator(9, 15),
        certain=True,
    ),
    PiiFinder(
        "phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{1,4}+\)?[ ./-][0-9]{2,4}+(?:[ -][0-9]{2,6}+){1,3}+(?![ -]?[0-9])",
        cues=_PHONE_CUES,
        shape=r"(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}|\(?0[1-9].*",
        plausible=_digit_count_validator(10, 12),
    ),
    PiiFinder(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        cues=_EMAIL_CUES,
        shape=r".{1,320}[A-Za-z]{2}",
        known=rf"(?i)\b(?:{_EMAIL_TLDS})$",
        public=rf"(?i)^(?:{_ROLE_MAILBOXES})\b",
    ),
    PiiFinder(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        cues="account|compte|cuenta|iban|konto",
        known=f"^(?:{_IBAN_COUNTRIES})",
        check=_passes_mod_97,
    ),
    PiiFinder(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="social security|ssn|taxpayer",
        shape=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    PiiFinder(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        cues="api_?key|auth|bearer|clave|key|passwd|password|passwort|secret|token",
        known=f"^(?:{_KEY_PREFIXES})",
        plausible=lambda span: span.rlike("[A-Za-z][0-9]")
        & span.rlike("[0-9][A-Za-z]"),
    ),
    PiiFinder(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?!(?:ear|err|rau|adame|onsieur|eñora?|rs?|s) )\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu})",
        cues="author|dear|dr|frau|herr|madame|mme|monsieur|mrs?|ms|name|nom|nombre|prof|señora?|signed|sra?",
        known=f"^(?:{_GIVEN_NAMES}) ",
        public=f" (?:{_SURNAME_STOPWORDS})$",
    ),
    PiiFinder(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? (?:{_STREET_WORDS})\b",
        cues="address|adresse|dirección|lives|resides|ship",
        known=f" (?:{_STREET_WORDS})$",
    ),
)
PII_KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))


def find_candidate_spans(text: Column) -> Column:
    """Return the text's candidate spans as an array of structs, sorted by start and then in `PII_KINDS` order.

    `start` and `end` are zero-based code point offsets, end exclusive. `finder` is an index into `FINDERS`.
    `votes` and `traits` follow the order of `LABELERS` and `SPAN_FEATURES`, respectively.
    """
    non_null_text = F.coalesce(text, F.lit(""))
    return F.sort_array(
        F.concat(
            *(
                _find_matches(non_null_text, finder_index, finder)
                for finder_index, finder in enumerate(FINDERS)
            )
        )
    )


def _find_matches(text: Column, finder_index: int, finder: PiiFinder) -> Column:
    """Return one finder's candidate spans.

    Spark has no function that returns all match offsets, so they are the cumulative sum of gap and match lengths.
    """

    def build_candidates(spans: Column, gaps: Column) -> Column:
        ends = running(
            F.transform(spans, lambda span, i: F.length(gaps[i]) + F.length(span)),
            lambda a, b: a + b,
        )
        positions = F.transform(
            ends, lambda end, i: F.struct(end.alias("end"), i.alias("at"))
        )
        if finder.plausible:
            positions = F.filter(positions, lambda pos: finder.plausible(spans[pos.at]))
        return F.transform(
            positions,
            lambda pos: _build_candidate(
                finder_index,
                finder,
                pos.end,
                gaps[pos.at],
                spans[pos.at],
                gaps[pos.at + 1],
            ),
        )

    def locate_matches(spans: Column) -> Column:
        candidates = evaluate_once(
            F.split(text, finder.pattern), lambda gaps: build_candidates(spans, gaps)
        )
        return F.when(F.size(spans) > 0, candidates).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(finder.pattern), 0), locate_matches
    )


def _build_candidate(
    finder_index: int,
    finder: PiiFinder,
    end: Column,
    gap_before: Column,
    span: Column,
    gap_after: Column,
) -> Column:
    left_context = F.right(gap_before, F.lit(_CONTEXT_CHARS))
    matches_shape = span.rlike(f"^(?:{finder.shape})$") if finder.shape else None
    passes_check = finder.check(span) if finder.check else None
    is_embedded = left_context.rlike(r"(?:[\p{L}0-9]|[0-9][.-])\z") | F.left(
        gap_after, F.lit(2)
    ).rlike(r"^(?:\p{L}|[.-]?[0-9])")
    votes = [
        _verdict_to_vote(matches_shape),
        _verdict_to_vote(passes_check),
        _vote(
            _matches_gazetteer(span, finder.known),
            _matches_gazetteer(span, finder.public),
        ),
        _vote(
            _has_preceding_cue(left_context, finder.cues),
            _has_preceding_cue(left_context, _NON_PII_CUES),
        ),
        _vote(F.lit(False), is_embedded),
    ]
    features = [
        F.length(span) >= 24,
        span.rlike("[0-9]"),
        span.rlike(r"\p{L}"),
        span.contains(" "),
        span.rlike(r"\p{Lu}") & span.rlike(r"\p{Ll}"),
        left_context.rlike(r"""[:=]\s*["']?\z"""),
    ]
    is_certain = (
        F.lit(finder.certain)
        if passes_check is None
        else F.lit(finder.certain) & passes_check
    )
    return F.struct(
        (end - F.length(span)).alias("start"),
        F.lit(PII_KINDS.index(finder.kind)).alias("rank"),
        F.lit(finder_index).alias("finder"),
        end.alias("end"),
        is_certain.alias("certain"),
        F.array(*votes).alias("votes"),
        F.array(*features).cast("array<int>").alias("traits"),
    )


def _vote(positive: Column, negative: Column) -> Column:
    return F.when(negative, -1).when(positive, 1).otherwise(0)


def _verdict_to_vote(verdict: Column | None) -> Column:
    return F.lit(0) if verdict is None else F.when(verdict, 1).otherwise(-1)


def _matches_gazetteer(span: Column, gazetteer: str | None) -> Column:
    return span.rlike(gazetteer) if gazetteer else F.lit(False)


def _has_preceding_cue(left_context: Column, cues: str) -> Column:
    """Check whether either of the two words before the span is a cue on the same line."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^\p{{L}}\n]*+(?:\p{{L}}++[^\p{{L}}\n.]*+)?\z"
    )
