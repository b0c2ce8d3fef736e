"""Preparing text corpora, web pages, vectors and chats for training language models."""
