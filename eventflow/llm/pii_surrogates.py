"""Surrogates for personal data.

Names after a title or words such as "my name is", e-mail addresses, phone,
card, account and insurance numbers, network addresses and credentials are
replaced by invented ones of the same type and format.  Once a name is found,
each of its parts is replaced wherever else the document has it.

A surrogate follows from a secret key and the value, so a value has one
surrogate in all documents.  Names are drawn word by word, so a surname keeps
its surrogate whatever stands before it.  Where two values would meet in one
surrogate, or a surrogate is itself a value found in the corpus, it is drawn
again, each time from a larger space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize

MALE = r"Mr|Herrn?|M|Sr|Señor|Monsieur|г-н|κ\.?κ"
FEMALE = r"Mrs|Ms|Miss|Frau|Mme|Mlle|Sra|Señora|Madame|г-жа|κα"
OTHER = r"Dr|Dra|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Rev|Capt|Captain|Sgt|Lt|д-р|проф"
CUES = (
    r"[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es"
    r"|[Мм]еня зовут|[Μμ]ε λένε"
)
LEAD = rf"(?:(?:(?:{MALE}|{FEMALE}|{OTHER})\.?|{CUES}) )+"
# Inner apostrophes and hyphens belong to a word, a possessive ending doesn't.
JOINED = r"(?:['’-](?!s(?!\p{L}))[\p{L}\p{N}]+)*"
NAME = rf"(?:\p{{Lu}}\p{{L}}+{JOINED}|\p{{Lu}}{JOINED.removesuffix('*')}+|\p{{Lu}}\.)"
BETWEEN = r"(?: (?:von|van|der|den|de|del|della|di|da|du|la|zu|bin|al))*"
PIECE = rf"[\p{{L}}\p{{N}}]+{JOINED}|[^\p{{L}}\p{{N}}]+"
LABEL = r"(?i:password|passwort|passwd|pwd|api[_-]?key|secret|token)[\"']? ?[:=] ?[\"']?"
ISSUER = r"AKIA|ASIA|[spr]k[-_]|gh[a-z]_|xox[a-z]-"
SECRET = r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])"
KEY = (
    rf"(?<![A-Za-z0-9_-])(?:(?:{ISSUER})[A-Za-z0-9_-]{{16,}}"
    r"|(?=[A-Za-z_-]*\d)(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{32,})"
)
PATTERNS = {
    "labelled": rf"(?<!\p{{L}}){LABEL}(?!{SECRET}|{KEY})(?=[^\s\"',;]*[\p{{L}}\p{{N}}])[^\s\"',;]{{6,}}",
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": SECRET,
    "key": KEY,
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<![A-Za-z0-9])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?![A-Za-z0-9])",
    "long_address": r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\p{L}\p{N}:])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<![\d.(-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
    # National numbers: nine digits or more from a 0 on, but no dates.
    r"|(?<![\p{L}\d.,:/(-])(?=\(?0)(?!\d\d[ /-]\d\d[ /-]\d{4})(?=\(?\d(?:[ /)-]{0,2}\d){8})\(?0\d{1,4}\)?[ /-]{1,2}\d{2,8}(?:[ -]\d{2,5}){0,4}(?!\d)",
    "insurance": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){LEAD}{NAME}(?:{BETWEEN} {NAME}){{0,3}}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What a text must hold for any pattern to match.
HINT = rf"[@\d]|{LEAD}\p{{Lu}}|{LABEL}|{ISSUER}"

SYLLABLES = {
    "latin": "ba de fi go ka le mi no pa re si to va we zo lu",
    "cyrillic": "ба де фи го ка ле ми но па ре си то ва жу зо лу",
    "greek": "βα δε φι γο κα λε μι νο πα ρε σι το θα ξυ ζο λυ",
}
ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("ς", "να")}
NAME_WORD = "\ue000"  # stands before a word of a name where such words and whole values are mixed
SAME_FORMAT = 3  # draws that keep the format before a surrogate may be longer than its value

Attempts = Callable[[Column], Column]  # how often a value or a word of a name was drawn again


def _nibble(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 255 taken from place ``at`` of a hex digest."""
    place = at if isinstance(at, Column) else F.lit(at)
    return F.conv(F.substr(digest, F.pmod(place * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")


def _pick(choices: str, at: Column) -> Column:
    return F.substr(F.lit(choices), F.pmod(at, F.lit(len(choices))) + 1, F.lit(1))


def _same_shape(value: Column, digest: Column, hexadecimal: bool = False) -> Column:
    """Another character of the same kind for each digit and letter; the rest stays."""
    small, large = ("abcdef", "ABCDEF") if hexadecimal else ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    def other(c: Column, i: Column) -> Column:
        n = _nibble(digest, i) + F.floor(i / 31).cast("int") * 7
        return (
            F.when(c.between("0", "9"), _pick("0123456789", n))
            .when(c.rlike(r"\p{Lu}"), _pick(large, n))
            .when(c.rlike(r"\p{L}"), _pick(small, n))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _checked_sum(digits: Column) -> Column:
    """Sum of the card check over a string of digits."""

    def add(c: Column, i: Column) -> Column:
        d = c.cast("int") * F.when(i % 2 == F.length(digits) % 2, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(digits, ""), add), F.lit(0), lambda a, x: a + x)


def _card(value: Column, digest: Column) -> Column:
    """First digit, separators and a valid check digit are kept."""
    drawn = F.concat(F.substring(value, 1, 1), F.substr(_same_shape(value, digest), F.lit(2)))
    body = F.substr(drawn, F.lit(1), F.length(drawn) - 1)
    bare = F.translate(body, " -", "")
    check = F.pmod(-_checked_sum(F.concat(bare, F.lit("0"))), F.lit(10)).cast("string")
    valid = _checked_sum(F.translate(value, " -", "")) % 10 == 0
    return F.when(valid, F.concat(body, check)).otherwise(drawn)


def _script(word: Column, of: Callable[[str], Column]) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), of("cyrillic")).when(word.rlike(r"\p{IsGreek}"), of("greek")).otherwise(of("latin"))


def _stem(word: Column, key: str, attempt: Column) -> Column:
    """Four syllables in the script of ``word``, and one more for each new attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), F.lower(word), attempt.cast("string")), 256)

    def of(script: str) -> Column:
        some = F.array(*[F.lit(s) for s in SYLLABLES[script].split()])
        spoken = F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.element_at(some, _nibble(digest, i) % 16 + 1))
        return F.array_join(spoken, "")

    return _script(word, of)


def _name(value: Column, key: str, attempts: Attempts) -> Column:
    """The title stays; each name becomes one of the same script, gender and case, and an initial another one."""
    title = F.regexp_extract(value, f"^{LEAD}", 0)
    female = title.rlike(rf"^(?:{FEMALE})\.? ").cast("int")

    def invented(word: Column) -> Column:
        ending = _script(word, lambda script: F.element_at(F.array(*map(F.lit, ENDINGS[script])), female + 1))
        made = F.concat(F.initcap(_stem(word, key, attempts(_name_word(word)))), ending)
        return (
            F.when(word.rlike(r"^\p{Ll}"), word)
            .when(word.endswith("."), F.concat(F.substring(made, 1, 1), F.lit(".")))
            .when(word == F.upper(word), F.upper(made))
            .otherwise(made)
        )

    return F.concat(title, F.array_join(F.transform(_names(value), invented), " "))


def _name_word(word: Column) -> Column:
    return F.concat(F.lit(NAME_WORD), F.lower(word))


def _drawn_units(values: Column) -> Column:
    """What is drawn for some found values: each value itself, and each word of a name.

    Initials are drawn too, but there are too few to tell people apart, so they aren't listed.
    """
    words = lambda v: F.transform(F.filter(_names(v), lambda w: w.rlike(r"^\p{Lu}") & ~w.endswith(".")), _name_word)
    return F.array_distinct(F.flatten(F.transform(values, lambda v: F.when(v.rlike(f"^{LEAD}"), words(v)).otherwise(F.array(v)))))


def _names(value: Column) -> Column:
    """The words of a found name after its title."""
    return F.split(F.regexp_replace(value, f"^{LEAD}", ""), " ")


def _other_mentions(gap: Column, old: Column, new: Column) -> Column:
    """``gap`` with each capitalized word of ``old`` replaced by the word of ``new`` at its place."""

    def piece(word: Column) -> Column:
        at = F.when(word.rlike(r"^\p{Lu}"), F.array_position(old, F.lower(word)))
        made = F.get(new, (at - 1).cast("int"))
        shouted = (F.length(word) > 1) & (word == F.upper(word))
        return F.when(at > 0, F.when(shouted, F.upper(made)).otherwise(made)).otherwise(word)

    return F.array_join(F.transform(F.regexp_extract_all(gap, F.lit(PIECE), F.lit(0)), piece), "")


def surrogate(value: Column, key: str, attempt: Column | Attempts) -> Column:
    """The replacement of a value found by ``ANY``; another ``attempt`` gives another one."""
    attempts = attempt if callable(attempt) else lambda _: attempt
    attempt = attempts(value)
    digest = F.sha2(F.concat_ws("|", F.lit(key), value, attempt.cast("string")), 256)
    # Some formats leave few surrogates, such as a password of one letter among signs.
    longer = F.substr(digest, F.lit(40), F.greatest(attempt - SAME_FORMAT, F.lit(0)))
    shaped = _same_shape(value, digest)
    domain = F.substring_index(value, "@", -1)
    number = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), 1, 6), 16, 10)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (_nibble(digest, i) % 254 + 1).cast("string"))
    is_a = {kind: value.rlike(rf"^(?:{p})$") for kind, p in PATTERNS.items()}
    kept = F.regexp_extract(value, rf"^(?:{LABEL}|{ISSUER})", 0)
    labelled = F.substr(value, F.length(kept) + 1)
    of_labelled = F.sha2(F.concat_ws("|", F.lit(key), labelled, attempt.cast("string")), 256)
    made = (
        F.when(is_a["labelled"], F.concat(kept, _same_shape(labelled, of_labelled)))
        .when(is_a["secret"], _same_shape(value, digest, hexadecimal=True))
        .when(is_a["card"], _card(value, digest))
        .when(is_a["long_address"], _same_shape(value, digest, hexadecimal=True))
        .when(is_a["address"], F.array_join(octets, "."))
        .when(is_a["key"], F.concat(kept, F.substr(shaped, F.length(kept) + 1)))
        .when(is_a["account"], F.concat(F.substring(value, 1, 2), F.substr(shaped, F.lit(3))))
        .when(value.startswith("+"), F.concat(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0), F.regexp_replace(shaped, r"^\+\d{1,3}(?=\D)|^\+\d", "")))
        .otherwise(shaped)
    )
    mail = F.concat(longer, _same_shape(F.substring_index(value, "@", 1), digest), F.lit("@mail"), number, F.lit(".example.org"))
    return (
        F.when(value.contains("@") & ~is_a["labelled"], mail)
        .when(is_a["name"], _name(value, key, attempts))
        .otherwise(F.concat(made, longer))
    )


def redrawn(values: DataFrame, key: str) -> DataFrame:
    """``value``, ``attempt`` and ``surrogate`` of those values whose first surrogate could not stay.

    ``values`` has one row per different ``value``, or word of a name behind
    ``NAME_WORD``.  In each round the smallest value keeps a shared surrogate
    and the others draw again, as do values whose surrogate is in use as a
    value.  Surrogates get longer from round to round, so all find one.
    """
    value, named = F.col("value"), F.col("value").startswith(NAME_WORD)
    word = F.substr(value, F.lit(2))

    def draw(rows: DataFrame) -> DataFrame:
        attempt = F.col("attempt")
        return rows.withColumn(
            "surrogate", F.when(named, F.concat(F.lit(NAME_WORD), _stem(word, key, attempt))).otherwise(surrogate(value, key, attempt))
        )

    # A name may end in either way.
    endings = F.flatten(F.array(*(F.array(*map(F.lit, e)) for e in ENDINGS.values())))
    looks = F.when(named, F.transform(endings, lambda e: F.concat("surrogate", e))).otherwise(F.array("surrogate"))
    drawn = materialize(draw(values.select("value", F.lit(0).alias("attempt"))), "surrogates")
    while True:
        shared = drawn.groupBy("surrogate").agg(F.count("*").alias("n"), F.min("value").alias("keeper")).where("n > 1")
        in_use = drawn.select("value", "attempt", F.explode(looks).alias("look")).join(values.select(value.alias("look")), "look")
        again = materialize(
            drawn.join(shared, "surrogate")
            .where("value != keeper")
            .select("value", "attempt")
            .unionByName(in_use.select("value", "attempt"))
            .distinct(),
            "surrogates-again",
        )
        if again.isEmpty():
            return drawn.where("attempt > 0").select("value", "attempt", "surrogate")
        redone = draw(again.withColumn("attempt", F.col("attempt") + 1))
        drawn = materialize(drawn.join(again.select("value"), "value", "left_anti").unionByName(redone), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The documents with surrogates in ``text_col``; all other columns stay.

    ``count_col`` names an added column with the number of replaced values,
    without further mentions of a name.  A name that never follows a title
    or cue in its document isn't found, and a password of signs alone, such as
    ``********``, stays.  Repeated rows get the same surrogates.
    Null and empty texts stay as they are.  ``key`` decides all surrogates:
    keep it secret, and keep it to get the same ones again.
    """
    text = F.col(text_col)
    none = F.array().cast("array<string>")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(none)
    values = docs.select(F.explode(F.array_distinct(found)).alias("value")).distinct()
    values = values.select(F.explode(_drawn_units(F.array("value"))).alias("value")).distinct()
    others = redrawn(materialize(values, "personal-values"), key)

    columns = docs.columns
    whole = docs.withColumn("__found", F.coalesce(found, none))
    again = F.lit(None).cast("map<string,int>")
    if not others.isEmpty():
        held = (
            docs.select(text.alias("__text"), F.explode(_drawn_units(found)).alias("value"))
            .join(broadcast_if_small(others), "value")
            .groupBy(F.xxhash64("__text").alias("__hash"), F.md5("__text").alias("__digest"))
            .agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("__others"))
        )
        has_any = F.size("__found") > 0
        whole = (
            whole.withColumn("__hash", F.when(has_any, F.xxhash64(text)))
            .withColumn("__digest", F.when(has_any, F.md5(text)))
            .join(broadcast_if_small(held), ["__hash", "__digest"], "left")
        )
        again = F.col("__others")

    def replaced(value: Column) -> Column:
        return surrogate(value, key, lambda drawn: F.coalesce(F.element_at(again, drawn), F.lit(0)))

    def of_names(values: str) -> Column:
        """Words of the found names, taken from these values or their surrogates."""
        return F.flatten(F.transform(F.filter(values, lambda v: v.rlike(f"^{LEAD}")), _names))

    whole = whole.withColumn("__new", F.transform("__found", replaced))
    whole = whole.withColumn("__new_words", of_names("__new")).withColumn(
        "__old_words", F.transform(of_names("__found"), lambda w: F.when(w.rlike(r"^\p{Lu}"), F.lower(w)).otherwise(""))
    )
    gaps = F.split(text, ANY)
    gaps = F.when(
        F.size("__old_words") > 0, F.transform(gaps, lambda g: _other_mentions(g, F.col("__old_words"), F.col("__new_words")))
    ).otherwise(gaps)
    filled = F.zip_with(gaps, "__new", lambda gap, s: F.concat(gap, F.coalesce(s, F.lit(""))))
    new_text = F.when(F.size("__found") > 0, F.array_join(filled, "")).otherwise(text)
    out = [new_text.alias(c) if c == text_col else F.col(c) for c in columns]
    return whole.select(*out, *([F.size("__found").alias(count_col)] if count_col else []))
