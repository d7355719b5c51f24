"""Structured Streaming jobs over the store's arrivals.

The store announces each new object as a listing row (key, size, write
time, etag, storage class); arrivals land as files in a folder and are read
with a file stream, oldest first. Object content is looked up by key.
Every job keeps its progress in a checkpoint, drains what is available
with an ``availableNow`` trigger and stops, and writes idempotently per
micro-batch, so a restart from the checkpoint neither repeats nor loses
rows.
"""
