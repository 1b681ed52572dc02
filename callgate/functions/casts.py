"""Text-to-value casts for contract column types.

Each rule is written once, as SQL over the text of a value, so that DataFrame
queries and the views a load publishes for plain SQL share it. A rule yields NULL
for text it does not accept; :func:`strict_sql` raises at read time instead.

Texts may be long and hostile. Repeated groups in patterns are possessive (``*+``):
Java matches these in a loop, while a greedy group takes a stack frame for each
repetition and would end the process on a long text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgate.functions.types import FAMILY_OF, INTEGER_RANGES, SPARK_TYPES


def _strip(v: str) -> str:
    return rf"regexp_replace({v}, r'^[ \t]+|[ \t]+$', '')"


def _matches(v: str, pattern: str) -> str:
    return f"regexp_like({v}, r'{pattern}')"


def _part(v: str, pattern: str, group: int) -> str:
    return f"regexp_extract({v}, r'{pattern}', {group})"


# Decimal digits with single '_' between digits, an optional fraction and an
# optional exponent.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?[0-9]+)?\z"
_HEX = r"^([+-]?)0[xX]0*([0-9a-fA-F]{0,32})\z"
_TWO_64 = "18446744073709551616"


def integer_sql(v: str, type_name: str) -> str:
    """Whole number within the contract type's range: decimal text (fractions
    rounded half away from zero, exponents allowed) or 0x hexadecimal."""
    low, high = INTEGER_RANGES[type_name]
    text = _strip(v)
    digits = f"lpad({_part(text, _HEX, 2)}, 32, '0')"
    upper, lower = (f"try_cast(conv(substring({digits}, {at}, 16), 16, 10) as decimal(38,0))" for at in (1, 17))
    both = f"try_add(try_multiply(try_cast({upper} as decimal(20,0)), cast({_TWO_64}BD as decimal(20,0))), {lower})"
    number = (
        f"case when {_matches(text, _NUMBER)} then try_cast(replace({text}, '_', '') as decimal(38,0)) "
        f"when {_matches(text, _HEX)} and {_matches(text, '[xX][0-9a-fA-F]')} then "
        f"if({_part(text, _HEX, 1)} = '-', -1BD, 1BD) * try_cast({both} as decimal(38,0)) end"
    )
    # The views of a load hold this text once for each column, so the number stands in it once.
    if low < 0:
        return f"try_cast({number} as {SPARK_TYPES[type_name]})"
    return f"get(filter(array(try_cast({number} as decimal(38,0))), n -> n between {low}BD and {high}BD), 0)"


_FLOAT_SPECIAL = r"(?i)^([+-]?)(inf|infinity|nan)\z"


def floating_sql(v: str, type_name: str) -> str:
    """Decimal or scientific text, '_' between digits, inf/infinity/nan. Each
    precision is read from the text at once, since two steps would round twice."""
    text, to = _strip(v), SPARK_TYPES[type_name]
    return (
        f"case when {_matches(text, _NUMBER)} then try_cast(replace({text}, '_', '') as {to}) "
        f"when {_matches(text, _FLOAT_SPECIAL)} then try_cast({text} as {to}) end"
    )


_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def decimal_sql(v: str) -> str:
    """Fixed point with 3 fraction digits, rounded half away from zero; no
    thousands separators, currency signs or decimal commas."""
    return f"case when {_matches(_strip(v), _DECIMAL)} then try_cast({_strip(v)} as decimal(18,3)) end"


def boolean_sql(v: str) -> str:
    """Boolean words ignoring case; padded text is not accepted."""
    return (
        f"case when lower({v}) in ('true', 't', 'yes', 'y', '1') then true "
        f"when lower({v}) in ('false', 'f', 'no', 'n', '0') then false end"
    )


_DATE = r"^[ \t]*([0-9]{4})([-/. ])([0-9]{1,2})\2([0-9]{1,2})[ \t]*\z"


def _iso_date(v: str, pattern: str, year: int, month: int, day: int) -> str:
    return f"concat_ws('-', {_part(v, pattern, year)}, lpad({_part(v, pattern, month)}, 2, '0'), lpad({_part(v, pattern, day)}, 2, '0'))"


def date_sql(v: str) -> str:
    """A 4-digit year, then month and day of 1 or 2 digits, separated by one
    of '-', '/', '.' or ' ' used twice alike. The date must exist."""
    return f"case when {_matches(v, _DATE)} then try_cast({_iso_date(v, _DATE, 1, 3, 4)} as date) end"


_TIME = r"^[ \t]*([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,6}))?[ \t]*\z"


def time_sql(v: str) -> str:
    """Time of day normalized to 'HH:MM:SS[.fraction]' text."""
    h, m, s, fraction = (_part(v, _TIME, i) for i in (1, 2, 3, 4))
    fraction = f"regexp_replace({fraction}, '0+$', '')"
    return f"case when {_matches(v, _TIME)} then concat(lpad({h}, 2, '0'), ':', {m}, ':', {s}, if({fraction} = '', '', concat('.', {fraction}))) end"


_TIMESTAMP = (
    r"^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,9}))?)?"
    r"[ ]?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
    r"[ \t]*\z"
)


def _clock(v: str) -> str:
    """The time of a timestamp text as HH:MM:SS, midnight when it has none."""
    h, m, s = (_part(v, _TIMESTAMP, i) for i in (4, 5, 6))
    return f"concat(lpad({h}, 2, '0'), ':', lpad({m}, 2, '0'), ':', lpad({s}, 2, '0'))"


def timestamp_sql(v: str, type_name: str) -> str:
    """Zoneless timestamp: date, optional ' '/'T' time, optional ignored
    offset. _S rounds to seconds, _MS to milliseconds (half away from zero);
    TIMESTAMP and _NS keep microseconds and drop further digits."""
    fraction = f"rpad({_part(v, _TIMESTAMP, 7)}, 7, '0')"
    kept = {"TIMESTAMP_S": 0, "TIMESTAMP_MS": 3}.get(type_name)
    if kept is None:
        micros = f"cast(substring({fraction}, 1, 6) as bigint)"
    else:
        units = f"cast(concat('0', substring({fraction}, 1, {kept})) as bigint) + if(substring({fraction}, {kept + 1}, 1) >= '5', 1, 0)"
        micros = f"({units}) * {10 ** (6 - kept)}"
    whole = f"try_cast(concat({_iso_date(v, _TIMESTAMP, 1, 2, 3)}, ' ', {_clock(v)}) as timestamp_ntz)"
    return f"case when {_matches(v, _TIMESTAMP)} then timestampadd(MICROSECOND, {micros}, {whole}) end"


def timestamptz_sql(v: str) -> str:
    """Instant: as :func:`timestamp_sql` with microseconds, but a 'Z' or
    '+HH:MM' offset is applied; text without an offset is read as UTC."""
    offset = _part(v, _TIMESTAMP, 8)
    hours = f"if({offset} in ('', 'Z'), '+00', substring({offset}, 1, 3))"
    minutes = f"if(length({offset}) > 3, substring({offset}, -2, 2), '00')"
    fraction = f"substring(rpad({_part(v, _TIMESTAMP, 7)}, 6, '0'), 1, 6)"
    text = f"concat({_iso_date(v, _TIMESTAMP, 1, 2, 3)}, 'T', {_clock(v)}, '.', {fraction}, {hours}, ':', {minutes})"
    return f"case when {_matches(v, _TIMESTAMP)} then try_cast({text} as timestamp) end"


_PART = r"([+-]?[0-9]+)[ ]+(year|month|day|hour|minute|second)s?"
_CLOCK = r"([+-]?)([0-9]+):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,6}))?"
_INTERVAL = rf"^[ \t]*(?:{_PART}[ ]*)*+(?:{_CLOCK})?[ \t]*\z"


def interval_sql(v: str) -> str:
    """'<integer> <unit>' parts, optionally followed by a '[-]H:MM:SS[.f]'
    clock, into ``struct<months:int,days:int,micros:bigint>``. Sums are exact;
    what does not fit the result type is NULL."""
    low = f"lower({v})"
    amounts, units = (f"regexp_extract_all({low}, r'{_PART}', {i})" for i in (1, 2))

    def total(factors: dict[str, int]) -> str:
        factor = " ".join(f"when u = '{unit}' then {n}BD" for unit, n in factors.items())
        parts = f"zip_with({amounts}, {units}, (n, u) -> (case {factor} else 0BD end) * try_cast(n as decimal(18,0)))"
        return f"aggregate({parts}, cast(0 as decimal(38,0)), (a, p) -> cast(a + p as decimal(38,0)))"

    # The clock is what follows the last part.
    clock = rf"regexp_extract({low}, r'{_CLOCK}[ \t]*\z', 0)"
    h, m, s = (f"try_cast({_part(clock, _CLOCK, i)} as decimal(18,0))" for i in (2, 3, 4))
    fraction = f"cast(rpad({_part(clock, _CLOCK, 5)}, 6, '0') as int)"
    micros = f"if({_part(clock, _CLOCK, 1)} = '-', -1, 1) * ({h} * 3600000000 + {m} * 60000000 + {s} * 1000000 + {fraction})"
    months = f"try_cast({total({'year': 12, 'month': 1})} as int)"
    days = f"try_cast({total({'day': 1})} as int)"
    parts = total({"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000})
    micros = f"try_cast({parts} + if({clock} = '', 0, {micros}) as bigint)"
    value = f"named_struct('months', {months}, 'days', {days}, 'micros', {micros})"
    return (
        f"case when {_matches(low, _INTERVAL)} and {_matches(v, '[0-9]')} "
        f"and {months} is not null and {days} is not null and {micros} is not null then {value} end"
    )


_UUID = r"^(\{?)([0-9a-fA-F]{8})(-?)([0-9a-fA-F]{4})\3([0-9a-fA-F]{4})\3([0-9a-fA-F]{4})\3([0-9a-fA-F]{12})(\}?)\z"


def uuid_sql(v: str) -> str:
    """32 hex digits, plain or 8-4-4-4-12, optionally in braces; returned in
    lower-case hyphenated form."""
    parts = ", ".join(_part(v, _UUID, i) for i in (2, 4, 5, 6, 7))
    braces = f"length({_part(v, _UUID, 1)}) = length({_part(v, _UUID, 8)})"
    return f"case when {_matches(v, _UUID)} and {braces} then lower(concat_ws('-', {parts})) end"


_JSON_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'


def json_sql(v: str) -> str:
    """Exactly one JSON value, optional surrounding white space; repeated
    object keys are accepted; the text is kept unchanged. Values nested more than
    about 1,000 deep are not accepted.

    Spark counts the elements of a JSON array without looking at what follows it.
    So strings are checked and emptied first, and what is left must be one element
    of two arrays: a text that closes the array itself cannot fit both."""
    bare = f"regexp_replace({v}, r'{_JSON_STRING}', '\"\"')"
    short = f"regexp_replace({bare}, r'(?<=[1-9.])[0-9]++', '1')"  # long numbers are valid too
    lexical = rf"not regexp_like(replace({bare}, '\"\"', ''), '[\"\\\']')"
    fits = " and ".join(f"json_array_length(concat('[', {short}, '{rest}]')) = {n}" for rest, n in ((",0", 2), (",0,0", 3)))
    return f"case when {lexical} and {fits} then {v} end"


def binary_sql(v: str) -> str:
    """Bytes: each ASCII character gives its byte and '\\xHH' gives byte HH;
    any other backslash or a non-ASCII character makes the value NULL."""
    wrong = r"[^\x00-\x7F]|\\(?!x[0-9a-fA-F]{2})"
    tokens = rf"regexp_extract_all({v}, r'(?s)(\\x..|.)', 1)"
    hexed = f"array_join(transform({tokens}, t -> if(length(t) = 4, substring(t, 3, 2), hex(t))), '')"
    return f"case when {_matches(v, wrong)} then null when {_matches(v, 'x')} then unhex({hexed}) else cast({v} as binary) end"


_RULES = {
    "text": lambda v, t: v,
    "signed": integer_sql,
    "unsigned": integer_sql,
    "floating": floating_sql,
    "decimal": lambda v, t: decimal_sql(v),
    "boolean": lambda v, t: boolean_sql(v),
    "date": lambda v, t: date_sql(v),
    "time": lambda v, t: time_sql(v),
    "timestamp": timestamp_sql,
    "timestamptz": lambda v, t: timestamptz_sql(v),
    "interval": lambda v, t: interval_sql(v),
    "uuid": lambda v, t: uuid_sql(v),
    "json": lambda v, t: json_sql(v),
    "binary": lambda v, t: binary_sql(v),
}


def cast_sql(value: str, contract_type: str) -> str:
    """SQL of the lenient cast of ``value``, SQL itself, to a contract type (NULL
    when it does not cast). ``contract_type`` is one of the allowed names, any case."""
    name = contract_type.upper()
    return f"cast({_RULES[FAMILY_OF[name]](value, name)} as {SPARK_TYPES[name]})"


def strict_sql(value: str, contract_type: str, column_name: str) -> str:
    """As :func:`cast_sql`, but a non-NULL text that does not cast raises when it
    is read."""
    name = column_name.replace("\\", "\\\\").replace("'", "\\'")
    error = f"raise_error(concat('Conversion Error: could not convert value in column \\'{name}\\': ', {value}))"
    return f"coalesce({cast_sql(value, contract_type)}, case when {value} is not null then {error} end)"


def cast_text_to(value: str, contract_type: str) -> Column:
    """:func:`cast_sql` as a column."""
    return F.expr(cast_sql(value, contract_type))
