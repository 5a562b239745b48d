"""Lazy query plans for the tables and reports.

In each package, the topic modules define ``DataFrame -> DataFrame`` transforms shared by the stored
jobs. ``queries`` binds them to a directory of raw tables as functions of ``(spark, data_dir)``, and
the ``.sql`` files provide equivalent reference queries for the tests.
"""
