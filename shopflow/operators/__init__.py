"""DataFrame -> DataFrame transforms of the retail model. No I/O happens here."""
