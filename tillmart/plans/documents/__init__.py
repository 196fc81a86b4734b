"""Return and invoice reports built directly from the operational document tables."""
