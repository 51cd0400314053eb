"""DataFrame -> DataFrame operators over keyed bar series."""
