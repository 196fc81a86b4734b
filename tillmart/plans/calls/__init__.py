"""Reports on phone calls and their relation to returns. Call records are not deduplicated."""
