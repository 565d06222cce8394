"""Loading uploads, merging late and corrected data, and exporting."""
