"""Streaming sales loads. Each can resume after an interruption at any point and never drops late receipts."""
