"""Operators that turn raw crawled text, pages, chats and vectors into language-model training data.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of a folder.
Nothing outside this package imports it.
"""
