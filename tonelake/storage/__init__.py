"""Lake storage layer: table locations, readers and writers."""
