"""Preparing text corpora for language-model training, on Spark DataFrames.

Every operator takes and returns DataFrames (or is a column expression) and
works on whole texts: language-model scores, toxicity, license scans, source
mixing, token counts, near-copy joins, sampled subwords, URL rules, document
fingerprints and quality rules. Nothing outside this subpackage imports it.
"""
