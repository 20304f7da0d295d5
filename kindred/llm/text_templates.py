"""The template of a text: its tokens in one case, with typed placeholders for numbers, names and units.

"Tom pays $3" and "Mary Jane pays twenty-five euros" have the same. A token is a word, a single character
of a script that is written without spaces, or a whole number or name, however many words it has. Everything
else only parts tokens. All of this is built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    upper,
)

# The words that numbers are spelled with.
ONES = "one two three four five six seven eight nine".split()
TEENS = "zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "hundred thousand million billion".split()
CHINESE_NUMERALS = "零一二两三四五六七八九十百千万亿"

# Words that are units where they follow a number. So is any plural there, such as "calories" or "apples".
UNITS = """
    mm cm m km meter metre kilometer kilometre centimeter centimetre inch inches foot feet ft yard mile
    mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup
    ms s sec second min minute h hr hour day week month year mph kph
    cent dollar euro yen yuan rupee usd eur gbp percent degree kb mb gb tb
    joule kj calorie kcal watt kw kwh volt amp ampere ohm newton pascal kelvin mole mol hertz hz
""".split()

# Words that often follow a number and only look like plurals.
NOT_PLURALS = "was has his its this thus does gives equals plus minus times less unless versus across".split()

# Words that open sentences, and are not names although they are capitalised.
SENTENCE_STARTERS = """
    The An This That These Those There It He She They We You His Her Their Each Every If In On At For Of To
    After Before Then And But What Which Who When Where Why How Is Are Does Do Did Find
""".split()

# The placeholders. They sort before all letters.
NUMBER, UNIT, NAME = "#", "%", "@"

# Thai and Lao, Burmese, Khmer, kana and the Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)


def _any_word_pattern(words: list[str]) -> str:
    return rf"(?:{'|'.join(words)})(?![\p{{L}}\p{{M}}])"


_WORD = rf"(?:[a-z]|[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]])[a-z]*+[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]*+"
_DIGITS = r"\p{N}++(?:[.,]\p{N}++){0,6}+"
_PLAIN_TOKEN = rf"{_WORD}|{_DIGITS}|\p{{L}}\p{{M}}*+"

# Looking at the first letters spares most words the comparison with every number word.
_NUMBER_WORDS = ONES + TEENS + TENS + SCALES
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[at] for word in _NUMBER_WORDS}))}]" for at in range(3)
)
_BELOW_HUNDRED = rf"(?:{_any_word_pattern(TENS)}(?:[ -]{_any_word_pattern(ONES)})?+|{_any_word_pattern(TEENS + ONES)})"
_SCALE_SUFFIX = (
    rf"(?i:[ -]{_any_word_pattern(SCALES)}(?:(?: and)? {_BELOW_HUNDRED})?+){{0,12}}+"
)
_SPELLED_NUMBER = (
    rf"(?i:(?={_NUMBER_WORD_PREFIX})(?:{_BELOW_HUNDRED}|{_any_word_pattern(SCALES)}))"
)
_NUMBER = rf"(?:{_DIGITS}|{_SPELLED_NUMBER}){_SCALE_SUFFIX}|[{CHINESE_NUMERALS}]++"

# Two or three capitalised words are one name. A longer run of them is a title, and stays apart.
_NAME_START = rf"(?=\p{{Lu}}\p{{Ll}})(?!{_any_word_pattern(SENTENCE_STARTERS)})"
_MULTIWORD_NAME = (
    rf"(?=\p{{Lu}}\p{{L}}++[ -]\p{{Lu}})(?:(?<!\p{{Lu}}\p{{L}}{{1,30}} )|(?<=(?<!\p{{L}})(?:{'|'.join(SENTENCE_STARTERS)}) ))"
    rf"{_NAME_START}{_WORD}(?:[ -]{_NAME_START}{_WORD}){{1,2}}+(?! \p{{Lu}})"
)

# A currency sign in front of an amount is first moved behind it, after a mark. There it is the amount's unit.
_MOVED_CURRENCY_MARKER = "\N{INVISIBLE SEPARATOR}"
_PRICE = rf"(\p{{Sc}})({_DIGITS}{_SCALE_SUFFIX})(?![a-zA-Z\p{{Sc}}])"
_UNIT_SYMBOL = r"[\p{Sc}%]"

# Most tokens are lower-case words that start like no number, so those are tried first.
_COMMON_WORD = rf"(?!{_NUMBER_WORD_PREFIX})[a-z]++(?=[ ,.])"
_TOKEN = rf"(?! )(?:{_COMMON_WORD}|{_NUMBER}|{_MULTIWORD_NAME}|{_PLAIN_TOKEN}|{_UNIT_SYMBOL}(?<=[\p{{N}}{_MOVED_CURRENCY_MARKER}] ?.))"

# Patterns over tokens that each have a tab in front, in order of use.
_PLURAL = (
    rf"(?!\p{{Lu}}\p{{Ll}})(?i:(?!{_any_word_pattern(NOT_PLURALS)})\p{{L}}{{2,}}s)"
)
_PLACEHOLDERS = [
    (rf"\t(?=[^a-z]|(?i:{_NUMBER_WORD_PREFIX}))(?:{_NUMBER})(?![^\t])", f"\t{NUMBER}"),
    (
        rf"\t{NUMBER}\t(?:(?i:(?:{'|'.join(UNITS)})s?)|{_PLURAL}|{_UNIT_SYMBOL})(?![^\t])",
        f"\t{NUMBER}\t{UNIT}",
    ),
    (rf"\t{_NAME_START}[^\t]++", f"\t{NAME}"),
]


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """The tokens of a text as they are written. A null text has none."""
    return _extract_matches(
        regexp_replace(text, _PRICE, f"$2{_MOVED_CURRENCY_MARKER}$1"), _TOKEN
    )


def templates(texts: DataFrame, key: str) -> DataFrame:
    """Per row its `key`, the `template` of its `text`, and per token the `values` of the slots ('' for plain words).

    Both arrays start with an empty token, so tokens count from 1.
    """
    typed = array_join("tokens", "\t")
    for pattern, placeholder in _PLACEHOLDERS:
        typed = regexp_replace(typed, pattern, placeholder)
    values = f"zip_with(tokens, template, (token, kind) -> if(kind <= '{NAME}', upper(token), '')) AS values"
    return (
        texts.select(key, array_prepend(tokens("text"), "").alias("tokens"))
        .select(key, "tokens", split(upper(typed), "\t").alias("template"))
        .selectExpr(key, "template", values)
    )


def literal_templates(texts: DataFrame, key: str) -> DataFrame:
    """Like `templates`, but without any slot: every word and every number stands for itself."""
    template = array_prepend(_extract_matches(upper("text"), _PLAIN_TOKEN), "")
    return texts.select(key, template.alias("template")).selectExpr(
        "*", "array_repeat('', size(template)) AS values"
    )
