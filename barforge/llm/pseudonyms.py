"""Format-preserving pseudonyms for personal numbers, dates and addresses, in DataFrame functions only.

Each value found in a text is permuted within its own format by a keyed
Feistel network: halves of the value are shifted in turn by a keyed digest
of the other half.  The permutation is one to one, so equal values stay
equal across documents and different ones stay different.  Values that fail
their kind's check, such as card numbers with a wrong check digit, are left.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is looked for; the first that fits wins.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "key": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([/.])\d{2}\1\d{4})(?![\d/-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
}
ROUNDS = 8
# Dates move within eras of 270 * 270 days, counted from 1900 on; eras that leave the years of four digits stay as they are.
DATE_SIDE = 270
DATE_ERAS = (-9, 39)
# The same for dates written month first whose day is over 12, of which a month has 18.44 on average.
LATE_ERAS = (-5, 23)
LATE_DAYS = 30.436875 - 12


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _feistel(value: str, first: str, second: str, mixed: str, out: str) -> str:
    """SQL of a Feistel network over two halves; ``mixed`` shifts ``x.a`` by a digest of ``x.b`` and round ``r``."""
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('a', {first}, 'b', {second}),"
        f" (x, r) -> named_struct('a', x.b, 'b', {mixed}), x -> {out})"
    )


def _characters(value: str, alphabet: str, kind: str, key: str) -> str:
    """SQL that permutes a string of at least two characters, all from ``alphabet``."""
    digest = f"sha2(concat_ws('|', {key}, '{kind}', r, x.b), 512)"
    step = f"cast(conv(substr(d, pmod(3 * i, 124) + 1, 4), 16, 10) as int)"
    moved = f"substr('{alphabet}', pmod(instr('{alphabet}', substr(x.a, i, 1)) - 1 + {step}, {len(alphabet)}) + 1, 1)"
    # The digest is bound once for each round.
    mixed = f"array_join(flatten(transform(array({digest}), d -> transform(sequence(1, length(x.a)), i -> {moved}))), '')"
    half = f"cast(length({value}) div 2 as int)"
    return _feistel(value, f"substr({value}, 1, {half})", f"substr({value}, {half} + 1)", mixed, "concat(x.a, x.b)")


def _numbers(first: str, second: str, size: int, kind: str, key: str, out: str) -> str:
    """SQL that permutes a pair of numbers below ``size``."""
    shift = f"cast(conv(substr(sha2(concat_ws('|', {key}, '{kind}', r, x.b), 256), 1, 8), 16, 10) as bigint)"
    return _feistel("", f"cast({first} as bigint)", f"cast({second} as bigint)", f"(x.a + {shift}) % {size}", out)


def _let(name: str, value: str, body: str) -> str:
    """SQL that binds ``value`` to ``name`` once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _refill(pattern: str, value: str, filling: str) -> str:
    """SQL that puts the characters of ``filling`` where ``value`` has characters of ``pattern``."""
    gaps = f"split({value}, '{pattern}', -1)"
    return _let("g", gaps, f"array_join(transform(g, (gap, i) -> concat(gap, substr({filling}, i + 1, 1))), '')")


def _luhn(digits: str) -> str:
    """SQL of the check sum that is a multiple of ten for valid card numbers."""
    digit = f"cast(substr({digits}, -i, 1) as int)"
    return f"aggregate(sequence(1, length({digits})), 0, (s, i) -> s + if(i % 2 = 1, {digit}, {digit} * 2 - if({digit} > 4, 9, 0)))"


def _moved_day(number: str, eras: tuple[int, int], kind: str, key: str, out: str) -> str:
    """SQL that permutes a day's number within its era and passes it on to ``out`` as ``d``; null if there is no such day."""
    inner = f"pmod(n, {DATE_SIDE**2})"
    moved = _numbers(f"{inner} div {DATE_SIDE}", f"{inner} % {DATE_SIDE}", DATE_SIDE, kind, key, f"x.a * {DATE_SIDE} + x.b")
    day = _let("e", f"floor(n / {DATE_SIDE**2})", f"if(e between {eras[0]} and {eras[1]}, {_let('d', f'e * {DATE_SIDE**2} + {moved}', out)}, null)")
    return _let("n", number, f"if(n is null, null, {day})")


def _date(m: str, key: str) -> str:
    """SQL of the pseudonym of a date, or ``m`` itself if there is no such day.

    With slashes, a date that can be read day first is read so.  The others,
    month first with a day over 12, are numbered and permuted among
    themselves, so no date of one kind becomes one of the other.
    """
    start = "date'1900-01-01'"

    def days(form: str) -> str:
        return f"datediff(cast(try_to_timestamp({m}, '{form}') as date), {start})"

    choices = [
        _moved_day(days(form), DATE_ERAS, "date", key, f"date_format(date_add({start}, cast(d as int)), '{form}')")
        for form in ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy")
    ]
    months = f"((cast(right({m}, 4) as int) - 1900) * 12 + cast(left({m}, 2) as int))"
    # Days over 12 before month k, and the last month that has no more than d before it.
    before = f"(datediff(add_months({start}, k), {start}) - 12 * k)"
    near = f"cast(floor(d / {LATE_DAYS}) as int)"
    month = f"array_max(filter(sequence({near} - 2, {near} + 2), k -> {before} <= d))"
    late = _let("k", month, f"date_format(date_add(add_months({start}, k), cast(d - {before} + 12 as int)), 'MM/dd/yyyy')")
    # Valid day first, but in an era that stays: not to be read month first.
    number = f"if({days('dd/MM/yyyy')} is null, {days('MM/dd/yyyy')} - 12 * {months}, null)"
    return f"coalesce({', '.join([*choices, _moved_day(number, LATE_ERAS, 'late date', key, late)])}, {m})"


def _pseudonym(m: str, key: str, shift: int) -> str:
    """SQL of the pseudonym of the match ``m``, or ``m`` itself if it isn't valid; ``shift`` moves names of one letter."""
    digits = f"regexp_replace({m}, '[^0-9]', '')"

    name = f"regexp_replace(lower(substring_index({m}, '@', 1)), '[^a-z0-9]', '')"
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    fill = _refill("[a-z0-9]", f"lower(substring_index({m}, '@', 1))", "f")
    email = _let("n", name, _let("f", f"if(length(n) < 2, translate(n, '{letters}', '{letters[shift:] + letters[:shift]}'), {_characters('n', letters, 'email', key)})", f"concat({fill}, '@', substring_index({m}, '@', -1))"))

    token = _let("n", f"lower({m})", _characters("n", "0123456789abcdef", "key", key))
    token = f"if({m} = upper({m}), upper({token}), {token})"

    body = _let("n", f"left(n, length(n) - 1)", _characters("n", "0123456789", "card", key))
    checked = _let("f", f"concat({body}, '0')", f"concat(left(f, length(f) - 1), (10 - {_luhn('f')} % 10) % 10)")
    card = _let("n", digits, f"if({_luhn('n')} % 10 = 0, {_let('f', checked, _refill('[0-9]', m, 'f'))}, {m})")

    country = f"regexp_extract({m}, '^[+][0-9]{{1,3}}', 0)"
    rest = f"substr({m}, length({country}) + 1)"
    phone = _let("n", f"regexp_replace({rest}, '[^0-9]', '')", _let("f", _characters("n", "0123456789", "phone", key), f"concat({country}, {_refill('[0-9]', rest, 'f')})"))

    parts = f"transform(split({m}, '[.]'), o -> cast(o as int))"
    pair = "concat_ws('.', x.a div 256, x.a % 256, x.b div 256, x.b % 256)"
    address = _let("n", parts, f"if(array_max(n) > 255, {m}, {_numbers('n[0] * 256 + n[1]', 'n[2] * 256 + n[3]', 65536, 'address', key, pair)})")

    return (
        f"case when {m} like '%@%' then {email} when {m} rlike '^[0-9A-Fa-f]{{32,}}$' then {token}"
        f" when {m} like '+%' then {phone} when {m} rlike '^([0-9]{{1,3}}[.]){{3}}[0-9]{{1,3}}$' then {address}"
        f" when {m} rlike '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}[/.][0-9]{{2}}[/.][0-9]{{4}})$' then {_date(m, key)} else {card} end"
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in the column ``text`` by pseudonyms; all other columns stay as they are.

    Found are e-mail addresses (the domain stays), access keys of 32 to 64
    hexadecimal digits, card numbers with a valid check digit, international
    phone numbers, dates, and network addresses.  Null texts stay null.
    The query holds a digest of ``key``, never the key itself; an empty key
    is refused.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    found = _quoted("|".join(PATTERNS.values()))
    secret = hmac.new(key.encode(), b"pseudonyms", hashlib.sha256).hexdigest()
    new = f"transform(regexp_extract_all(`{text}`, {found}, 0), m -> {_pseudonym('m', _quoted(secret), 1 + int(secret, 16) % 35)})"
    joined = f"array_join(zip_with(split(`{text}`, {found}, -1), {new}, (gap, p) -> concat(gap, coalesce(p, ''))), '')"
    replaced = F.expr(f"case when `{text}` rlike {found} then {joined} else `{text}` end")
    return docs.select(*(replaced.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))
