"""Find licence statements in texts with ordered signature rules.

Rules cover statements that name a licence, and the wording of common licence texts and notices.  A rule is a pair of
patterns round a keyword: one for the words before it, one for the words after it.  Only texts that hold a keyword are
cut into words, and each keyword is tried with its own rules.  Detections that lie within a longer one are suppressed;
of equal ones, the rule that stands first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence families: label, and a pattern for the name in lower-case words.
FAMILIES = [
    ("agpl-3.0", "(gnu )?(affero general public|agpl( ?v? ?3( 0)?)?)"),
    ("lgpl", "(gnu )?(lesser general public|library general public|lgpl( ?v? ?[23]( [01])?)?)"),
    ("gpl-2.0", "(gnu )?gpl ?v? ?2( 0)?"),
    ("gpl-3.0", "(gnu )?gpl ?v? ?3( 0)?"),
    ("gpl", "(gnu )?(general public|gpl)"),
    ("apache-2.0", "apache( software)? (v ?)?2( 0)?"),
    ("apache-1.1", "apache( software)? (v ?)?1( 1)?"),
    ("apache", "apache( software)?"),
    ("mit-0", "mit (no attribution|0)"),
    ("mit", "(mit|expat|x11)"),
    ("bsd-4-clause", "(bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd-3-clause", "(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-2-clause", "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-0-clause", "(0bsd|bsd zero clause|zero clause bsd)"),
    ("bsd", "bsd( style)?"),
    ("isc", "isc"),
    ("mpl-2.0", "(mozilla public|mpl) (v ?)?2( 0)?"),
    ("mpl", "(mozilla public|mpl)"),
    ("epl-2.0", "(eclipse public|epl) (v ?)?2( 0)?"),
    ("epl", "(eclipse public|epl)"),
    ("edl", "(eclipse distribution|edl)"),
    ("cddl", "(common development and distribution|cddl)( 1 [01])?"),
    ("cpl", "(common public|cpl)( 1 0)?"),
    ("cc0-1.0", "(cc0|creative commons zero)( 1 0)?( universal)?"),
    ("cc-by-nc-nd", "(creative commons attribution noncommercial noderiv\\w*|cc by nc nd)( \\d \\d)?( international)?"),
    ("cc-by-nc-sa", "(creative commons attribution noncommercial sharealike|cc by nc sa)( \\d \\d)?( international)?"),
    ("cc-by-nc", "(creative commons attribution noncommercial|cc by nc)( \\d \\d)?( international)?"),
    ("cc-by-nd", "(creative commons attribution noderiv\\w*|cc by nd)( \\d \\d)?( international)?"),
    ("cc-by-sa", "(creative commons attribution share ?alike|cc by sa)( \\d \\d)?( international)?"),
    ("cc-by", "(creative commons attribution|cc by)( \\d \\d)?( international)?"),
    ("cc", "creative commons"),
    ("unlicense", "(unlicense|the unlicense)"),
    ("wtfpl", "(wtfpl|do what the f\\w+ you want to public)"),
    ("zlib", "(zlib|zlib libpng)"),
    ("libpng", "libpng"),
    ("boost", "(boost software|bsl 1 0)"),
    ("busl", "(business source|busl)( 1 1)?"),
    ("sspl", "(server side public|sspl)( v ?1)?"),
    ("elastic", "elastic( v ?2)?"),
    ("artistic-2.0", "artistic 2( 0)?"),
    ("artistic", "(clarified )?artistic"),
    ("perl", "perl( 5)?"),
    ("python", "(python software foundation|psf|python)( 2( 0)?)?"),
    ("php", "php( 3 0[01]?)?"),
    ("ruby", "ruby"),
    ("openssl", "openssl"),
    ("ofl", "(sil )?(open font|ofl)( 1 1)?"),
    ("eupl", "(european union public|eupl)( v? ?1 [012])?"),
    ("osl", "(open software|osl)( 3 0)?"),
    ("afl", "(academic free|afl)( v? ?[23] [01])?"),
    ("ecl", "(educational community|ecl)( 2 0)?"),
    ("ms-pl", "(microsoft public|ms pl)"),
    ("ms-rl", "(microsoft reciprocal|ms rl)"),
    ("odbl", "(open database|odbl)( 1 0)?"),
    ("odc-by", "(open data commons attribution|odc by)( 1 0)?"),
    ("gfdl", "(gnu )?(free documentation|gfdl|fdl)( 1 [123])?"),
    ("postgresql", "postgresql"),
    ("ncsa", "(ncsa|university of illinois)"),
    ("vim", "vim"),
    ("w3c", "w3c( software)?"),
    ("proprietary", "(proprietary|commercial|all rights reserved)"),
]

#: Ways to state a licence: keyword, words before it, words after it.  NAME stands for the family's pattern.
FORMS = [
    ("identifier", "spdx license ", " NAME"),
    ("licensed", "", " (under|with) (the )?(terms of the )?NAME( licen[sc]e)?"),
    ("released", "", " under (the )?(terms of the )?NAME( licen[sc]e)?"),
    ("distributed", "", " under (the )?(terms of the )?NAME( licen[sc]e)?"),
    ("available", "", " under (the )?(terms of the )?NAME( licen[sc]e)?"),
    ("licensed", "NAME ", ""),
    ("license", "(the )?NAME ", "( version \\d( \\d)?| v ?\\d( \\d)?)?"),
    ("licence", "(the )?NAME ", "( version \\d( \\d)?| v ?\\d( \\d)?)?"),
]
#: Families named like software, which something can be available under without being licensed so.
SOFTWARE = {"elastic", "libpng", "openssl", "perl", "php", "postgresql", "python", "ruby", "vim", "zlib"}
#: Wording of licence texts and notices that need not name the licence: label, keyword, words before it, words after it.
WORDING = [
    ("mit", "permission", "", " is hereby granted free of charge to any person obtaining a copy( of this software( and associated documentation files)?)?"),
    ("mit", "permission", "the above copyright notice and this ", " notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission", "", " to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "", " and use in source and binary forms with or without modification are permitted( provided that the following conditions are met)?"),
    ("bsd", "redistributions", "", " (of source code must retain|in binary form must reproduce) the above copyright notice( this list of conditions and the following disclaimer)?"),
    ("bsd-3-clause", "endorse", "may be used to ", " or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all ", " materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "warranty", "this software is provided as is without any express or implied ", " in no event will the authors be held liable"),
    ("zlib", "misrepresented", "the origin of this software must not be ", "( you must not claim that you wrote the original software)?"),
    ("gpl", "redistribute", "(this program|it) is free software you can ", " it and or modify it under the terms of the gnu general public"),
    ("lgpl", "redistribute", "(this library|it) is free software you can ", " it and or modify it under the terms of the gnu (lesser|library) general public"),
    ("agpl-3.0", "redistribute", "(this program|it) is free software you can ", " it and or modify it under the terms of the gnu affero general public"),
    ("mpl-2.0", "source", "this ", " code form is subject to the terms of the mozilla public license v 2 0"),
    ("boost", "permission", "", " is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "permission", "", " is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unlicense", "unencumbered", "this is free and ", " software released into the public domain"),
    ("postgresql", "permission", "", " to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("cc0-1.0", "waived", "has ", " all copyright and related or neighboring rights"),
]
#: Most words that a rule reads on either side of its keyword.
REACH = 24
#: Creative Commons licences are often given by their short name alone, which begins with one of these words.
SHORT_NAMES = [(label, keyword, after) for keyword, parts in (("cc", [
    ("cc-by-nc-nd", " by nc nd"), ("cc-by-nc-sa", " by nc sa"), ("cc-by-nc", " by nc"), ("cc-by-nd", " by nd"), ("cc-by-sa", " by sa"), ("cc-by", " by")]),
    ("cc0", [("cc0-1.0", "")])) for label, after in parts]
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def signature_rules() -> list[tuple[str, str, str, str]]:
    """`label, keyword, before, after` of every rule, the first ones first; anchored at the keyword."""
    named = [(label, keyword, before.replace("NAME", name), after.replace("NAME", name)) for keyword, before, after in FORMS for label, name in FAMILIES
             if keyword != "available" or label not in SOFTWARE]
    short = [(label, keyword, "", f"{after}( \\d \\d)?( international| universal)?") for label, keyword, after in SHORT_NAMES]
    return [(label, keyword, f"(^| )({before})$", f"^({after})(?= |$)") for label, keyword, before, after in named + WORDING + short]


def _words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and non-ASCII characters, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _OTHER, " "))


def find_licenses(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, n_words, phrases, detections` of every row's whole text.

    `phrases` holds `first_word, label` for every place of a base phrase.  `detections` holds `first_word, end_word,
    rule, label` for the signature rules that hold after suppression.  Words count from 0.  Null and empty texts have
    no words and empty lists.  Rows are never joined or regrouped, so repeated rows and ids stay as they are.
    """
    keywords = sorted({keyword for _, keyword, *_ in signature_rules()})
    rules = F.array(*[F.struct(F.lit(i).alias("rule"), *[F.lit(x).alias(n) for n, x in zip(("label", "keyword", "before", "after"), rule)])
                      for i, rule in enumerate(signature_rules())])
    gate = F.col("joined").rlike(f"(^| )({'|'.join(keywords)})( |$)")
    places = F.expr(f"""transform(filter(sequence(0, size(words) - 1), i -> words[i] in ({', '.join(map(repr, keywords))})), i -> struct(i as place,
        words[i] as keyword, if(i = 0, '', concat(array_join(slice(words, greatest(i - {REACH}, 0) + 1, least(i, {REACH})), ' '), ' ')) as before,
        concat(' ', array_join(slice(words, i + 2, {REACH}), ' ')) as after))""")

    def spaces(s: Column) -> Column:
        return F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))

    def matched(place: Column, rule: Column, side: str) -> Column:
        return F.call_function("regexp_extract", place[side], rule[side], F.lit(0))

    def phrase_starts(place: Column) -> Column:
        return F.filter(F.array(*[F.when((place["keyword"] == "license") & F.concat(F.lit(" "), place["before"]).endswith(f" {phrase[:-len('license')]}"),
                                         F.struct((place["place"] - phrase.count(" ")).cast("long").alias("first_word"), F.lit(label).alias("label")))
                                  for phrase, label in BASE_PHRASES.items()]), lambda x: x.isNotNull())

    def detected(place: Column) -> Column:
        held = F.filter(F.col("rules"), lambda r: (r["keyword"] == place["keyword"]) & F.rlike(place["before"], r["before"]) & F.rlike(place["after"], r["after"]))
        return F.transform(held, lambda r: F.struct(
            (place["place"] - spaces(F.ltrim(matched(place, r, "before")))).cast("long").alias("first_word"),
            (place["place"] + 1 + spaces(F.rtrim(matched(place, r, "after")))).cast("long").alias("end_word"), r["rule"].alias("rule"), r["label"].alias("label")))

    def covers(a: Column, b: Column) -> Column:
        within = (a["first_word"] <= b["first_word"]) & (a["end_word"] >= b["end_word"])
        longer = a["end_word"] - a["first_word"] > b["end_word"] - b["first_word"]
        return within & (longer | (a["rule"] < b["rule"]))

    rows = documents.select(F.col(id).alias(id), _words(F.col(text)).alias("joined"))
    counted = rows.select(id, F.when(F.col("joined") == "", 0).otherwise(spaces(F.col("joined")) + 1).cast("long").alias("n_words"),
                          F.when(gate, F.split("joined", " ")).alias("words"))
    found = (counted.withColumn("places", F.when(F.col("words").isNotNull(), places)).withColumn("rules", rules)
             .withColumn("phrases", F.flatten(F.transform("places", phrase_starts))).withColumn("all", F.flatten(F.transform("places", detected))))
    kept = F.filter("all", lambda d: ~F.exists("all", lambda other: covers(other, d)))
    return found.select(id, "n_words", F.coalesce("phrases", F.expr("cast(array() as array<struct<first_word: bigint, label: string>>)")).alias("phrases"),
                        F.coalesce(kept, F.expr("cast(array() as array<struct<first_word: bigint, end_word: bigint, rule: int, label: string>>)")).alias("detections"))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: words, places of base phrases, their first and last word, labels, and the share of words within licence statements."""
    def names(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    inside = F.aggregate("detections", F.lit(0).cast("long"), lambda n, d: n + d["end_word"] - d["first_word"])
    return find_licenses(documents).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"), names(F.col("phrases.label")).alias("base_labels"),
        names(F.concat("phrases.label", "detections.label")).alias("labels"),
        F.when(F.col("n_words") > 0, F.least(F.lit(1.0), inside / F.col("n_words"))).otherwise(0.0).alias("score"))
