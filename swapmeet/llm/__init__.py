"""Operators that prepare text corpora for training language models.

Inputs are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding). The rest of the library does not depend
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
