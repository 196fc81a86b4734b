"""Lightweight models built on the data mart. Each is trained and saved in one step, with a separate scoring step."""
