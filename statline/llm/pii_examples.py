"""Synthetic annotated sentences for training a PII model when no labeled data is available.

Each sentence contains one value surrounded by filler words: either PII, or a non-PII number or
code with a similar format. All values are randomly generated, not real personal data.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from statline.llm.pii_candidates import extract_digits, luhn_remainder
from statline.operators.reuse import with_columns_evaluated_once

# Alphabet for each mask placeholder. A trailing `!` stands for a card number's check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_FILLERS = (
    "~~~~ ~~ ~~~~~~ ",
    "~~~~~~~, ~~~ ",
    "~~ ~~~~~. ",
    "and the ",
    "~~~~~.\n",
    "",
)
_ENDINGS = (" ~~~~~ ~~~", " ~~ ~~~~~~~", ". ^~~~", ", ~~~~", "\n", "")


class _ExampleTemplate(NamedTuple):
    """Value masks with their prefixes (`leads`) and suffixes (`tails`), each `|`-separated."""

    kind: str | None
    masks: str
    leads: str = ""
    tails: str = ""


_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email", "~~~~.##@~~~~~.example|~~~~~~@~~~#.example.org", "|contact |mail to "
    ),
    _ExampleTemplate(
        "email",
        "~~~~~ [at] ~~~~ [dot] org|~~~.~~~(at)~~~~~.de|~~~~ at ~~~~ dot com",
        "|mail ",
    ),
    _ExampleTemplate("ip", "1##.%#.#.1##|%#.1##.%#.%#", "|host |from ip "),
    _ExampleTemplate(
        "ip",
        "2001:db8:&&&:&&&&::&&&&|fe80::&&&&:&&&:&&&&|&&:&&:&&:&&:&&:&&",
        "|client ",
    ),
    _ExampleTemplate(
        "card",
        "4##############!|5### #### #### ###!|4###-####-####-###!",
        "|card |visa ",
    ),
    _ExampleTemplate(
        "card",
        "4### #### #### ####|5###############",
        "card number |credit card: |tarjeta ",
    ),
    _ExampleTemplate(
        "phone", "+1 (%##) %##-####|+49 %# #######|+33 % ## ## ## ##", "|call |tel. "
    ),
    _ExampleTemplate(
        "phone",
        "(%##) %##-####|%##-%##-####|0% ## ## ## ##",
        "|call me on |fax: |tél. ",
    ),
    _ExampleTemplate(
        "phone",
        "%##.%##.####|%#########|0%# #######|%##-####",
        "phone |call |mobile: |tel ",
    ),
    _ExampleTemplate("national_id", "%##-##-####", "|SSN |social security number "),
    _ExampleTemplate(
        "national_id", "#########|### ## ####", "SSN: |passport no. |tax id "
    ),
    _ExampleTemplate(
        "bank_account",
        "DE## #### #### #### #### ##|GB##^^^^##############",
        "|IBAN |konto ",
    ),
    _ExampleTemplate(
        "birth_date",
        "19##-0%-1#|1#.0%.19##|%/2#/19##",
        "born on |date of birth: |geboren am ",
    ),
    _ExampleTemplate(
        "address",
        "%## M~~~~ Street|%# O~~ H~~~ Road|%### E~~~~~ Ave",
        "|lives at |ship to ",
    ),
    _ExampleTemplate(
        "secret", f"AKIA{'^' * 16}|ghp_{'*' * 35}#|sk-#{'*' * 31}", "|key |token: "
    ),
    _ExampleTemplate(
        "secret",
        f"{'&' * 18}|{'&' * 40}|{'*' * 12}|~~~~~~##",
        "password=|pwd: |api_key=",
    ),
    _ExampleTemplate(
        "secret",
        f"{'&' * 32}|{'&' * 40}|{'*' * 24}",
        'token = "|secret: "|password="',
        '"',
    ),
    _ExampleTemplate(
        None, "4###-####-####-####|5### #### #### ####|#########", "|order |serial "
    ),
    _ExampleTemplate(
        None,
        "4###############|5###############|%###############|%#########",
        "||ticket ",
    ),
    _ExampleTemplate(
        None, "%##-%##-####|%##-##-####|978-#-###-#####-#", "part |invoice |ISBN |sku "
    ),
    _ExampleTemplate(
        None, "%#|%##|%###|#.#|%#.##|19##-20##|%#-%#|%# %# %# %#|%## %##|%##-####"
    ),
    _ExampleTemplate(
        None, "% ### ###|%#.###.###|%######", "|total |price ", "| people| EUR| views"
    ),
    _ExampleTemplate(
        None, "%.#.#|#.%#.%###|%#.#.%###.%##|%##.9##.#.%##", "|version |build |v"
    ),
    _ExampleTemplate(
        None, "20##-0%-1#|1#.0%.20##|%/2#/19##|19##-0%-2#", "|on |published |released "
    ),
    _ExampleTemplate(None, "1#:3#:4#|0#:1#:2#|%:1#:0#", "|at |time: "),
    _ExampleTemplate(
        None,
        f"{'&' * 32}|{'&' * 40}|{'&' * 8}-&&&&-4&&&-&&&&-{'&' * 12}",
        "|commit |md5: ",
    ),
    _ExampleTemplate(
        None,
        "~~~~~~~|^~~~~~~~~~,|~~~~~_~~~~|######",
        "note: |name=|said: |width = |page=",
    ),
    _ExampleTemplate(
        None, "https://~~~~~.example/~~~~/%####|~~~~~-~~~~~~-~~~~-20##-~~~~", "|see "
    ),
    _ExampleTemplate(
        None, "% lane road|%# steps on the way|+% ###|+%#.# (%#)|XL## SIZE PACK ^^^^"
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and its PII `spans`, each with `kind`, `start` and `end`."""

    def sample_index(salt: str, size: Column, *extra_cols: Column) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt), *extra_cols), size).cast("int")

    def fill_mask(salt: str, masks: Column) -> Column:
        alphabets = map_from_arrays(
            lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values()))
        )

        def sample_char(placeholder: Column, i: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, placeholder), placeholder)
            char_idx = sample_index(salt, greatest(length(alphabet), lit(1)), i)
            return substring(alphabet, char_idx + 1, 1)

        mask = masks[sample_index(salt, F.size(masks))]
        return array_join(transform(split(mask, ""), sample_char), "")

    template_idx = (col("id") % len(_EXAMPLE_TEMPLATES)).cast("int")
    kind, masks, prefixes, suffixes = (
        lit(list(field))[template_idx]
        for field in zip(*_EXAMPLE_TEMPLATES, strict=True)
    )
    parts_df = with_columns_evaluated_once(
        spark.range(count, numPartitions=4),
        before=concat(
            fill_mask("filler", lit(list(_FILLERS))),
            fill_mask("lead", split(prefixes, "[|]")),
        ),
        value=fill_mask("value", split(masks, "[|]")),
        after=concat(
            fill_mask("tail", split(suffixes, "[|]")),
            fill_mask("end", lit(list(_ENDINGS))),
        ),
    )
    check_digit = (
        10 - luhn_remainder(concat(extract_digits(col("value")), lit("0")))
    ) % 10
    value = replace("value", lit("!"), check_digit.cast("string"))
    start = length("before")
    span = struct(
        kind.alias("kind"), start.alias("start"), (start + length("value")).alias("end")
    )
    return parts_df.select(
        concat("before", value, "after").alias("text"),
        when(kind.isNotNull(), array(span)).otherwise(array()).alias("spans"),
    )
