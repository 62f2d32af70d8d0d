"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a `run_...`
function that applies it to the tables of a data folder:

    language_id        language of a text by compression models
    jaccard_join       near-duplicate documents by shared word n-grams
    mixture            sampling sources, languages and topics to target weights
    licenses           licences recognised from their sentences
    line_dedup         repeated and nearly repeated lines
    decontamination    benchmark questions found in documents, re-parameterised ones too
    vector_search      exact top-k inner-product search
    personal_data      e-mail, address, card, phone and account spans
    chat               logged conversations without their earlier snapshots, rendered
    secret_scan        passwords, keys and other random strings
    centroid_clustering  k-means in whole numbers
    conversation_tree  beginnings shared by conversations, and what storing them once saves
    toxicity           toxic spans and document scores

Per-document work is an Arrow function over whole texts; everything that brings documents
together is a Spark join or aggregation.
"""
