"""The core pipeline: raw files to the bronze, silver and gold layers and their downstream reports."""
