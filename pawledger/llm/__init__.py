"""Text corpus preparation for language model training.

``quality_rules``    rule failure tracking, versioned policies and policy ablations
``quality_model``    logistic regression on hashed word n-grams
``language``         language identification with hyperdimensional profiles
``pii``              PII detection with fixed formats and patterns bootstrapped from them
``simhash``          near-duplicate clustering
``decontamination``  benchmark overlap detection, including passages with altered names and numbers
``mixing``           downsampling or upsampling of sources to target weights
``sharding``         size-limited shards using extendible hashing
``token_store``      token ids stored as searchable wavelet matrices
``warc``, ``fixity`` web archives and Merkle audits of their replicas
``conversations``    minimum-cost edits to repair the turn order of a chat
``manifest``         a Merkle root per dataset and an inclusion proof per row
``url_templates``    URL filtering with allow/block rules and learned path templates
``plans``            entry points that run each of these given a session and a directory

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
