"""License phrases and template containment against a plain search over all runs of words."""

import re

from corpus import documents, odd_texts

from seatwise.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    own, places = words(text), []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(own) - len(p) + 1) if own[i:i + len(p)] == p]
    found, best = set(), 0.0
    for label, template in licenses.TEMPLATES.items():
        t, n = set(template.split()), licenses.run_length(template)
        for held in [set(own[i:i + n]) for i in range(len(own))]:
            share = len(held & t) / len(t)
            if share >= licenses.CONTAINMENT:
                found.add(label)
                best = max(best, share)
    base = {label for _, label in places}
    starts = [i for i, _ in places]
    return (len(own), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), best)


def test_scan_equals_plain_search(spark):
    texts = odd_texts() + [
        "MIT License\nthe mit license, the MIT-license", "mit license", "license mit", "General public general public license",
        "x\nLicensed under the Apache License, Version 2.0 (the License)\ny", "apache license version 2 0 under licensed the",
        "All rights reserved.", "rights all", "redistribution and use in source and binary forms with modification are permitted or without",
        "Released under\nthe MIT\nlicense", "apache " * 50 + "license"]
    texts += [texts[-11]] * 2
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(documents(spark, texts, clashing=True)).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_wrapped_notices_are_found(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    apart = "\n".join(f"{w} {'and so on ' * 9}" for w in licenses.TEMPLATES["mit-grant"].split())
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(documents(spark, [mit, bsd, f"a b\n\n{mit}\n{bsd}", apart])).collect()}
    assert got == {0: ("mit-grant", 1.0), 1: ("bsd", 1.0), 2: ("bsd,mit-grant", 1.0), 3: ("", 0.0)}


def test_words_spread_over_a_long_line_are_no_notice(spark):
    texts = ["We thank all readers. Their rights matter to us. The back room is reserved for members.",
             "Photos by the staff. All rights reserved. Call us for prints, seats are reserved at all times.",
             " ".join(f"{w} and so on" for w in licenses.TEMPLATES["bsd"].split()), "All rights are reserved"]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: ("", 0.0), 1: ("all-rights-reserved", 1.0), 2: ("", 0.0), 3: ("all-rights-reserved", 1.0)}


def test_empty_tables(spark):
    docs = documents(spark, ["mit license"])
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
    assert licenses.scan_licenses(docs, templates={}).first().labels == "mit"
