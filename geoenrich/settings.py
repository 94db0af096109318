"""Deployment paths and credentials, loaded from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from geoenrich.geocoding.web import WebProvider

ENV_PREFIX = "GEOENRICH_"
_REQUIRED = ("HOTELS", "WEATHER", "OUTPUT", "WORK")
_AZURE_SCHEMES = ("wasb", "wasbs", "abfs", "abfss")


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. Input and output may use different storage accounts."""

    hotels: str
    weather: str
    output: str
    work: str
    responses: str | None = None
    gazetteer: str | None = None
    provider: WebProvider | None = None
    repair: bool = False
    by_position: bool = False
    input_key: str | None = field(default=None, repr=False)
    output_key: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Read each field from GEOENRICH_<FIELD> and build the provider with `web_provider`."""
        missing = [
            ENV_PREFIX + name
            for name in _REQUIRED
            if not environment.get(ENV_PREFIX + name)
        ]
        if missing:
            raise ValueError(f"missing from the environment: {', '.join(missing)}")
        names = (*_REQUIRED, "RESPONSES", "GAZETTEER", "INPUT_KEY", "OUTPUT_KEY")
        values = {
            name.lower(): environment.get(ENV_PREFIX + name) or None for name in names
        }
        for name in ("REPAIR", "BY_POSITION"):
            flag = (environment.get(ENV_PREFIX + name) or "false").lower()
            if flag not in ("true", "false"):
                raise ValueError(
                    f"{ENV_PREFIX}{name} must be true or false, not {flag!r}"
                )
            values[name.lower()] = flag == "true"
        return cls(**values, provider=web_provider(environment))

    def storage_config(self) -> dict[str, str]:
        """Return the Spark config that sets the key for each Azure storage account in use."""
        input_paths = (self.hotels, self.weather, self.responses, self.gazetteer)
        path_key_pairs = [(path, self.input_key) for path in input_paths if path]
        path_key_pairs += [(path, self.output_key) for path in (self.output, self.work)]
        config = {}
        for path, key in path_key_pairs:
            url = urlsplit(path)
            if key and url.scheme in _AZURE_SCHEMES:
                config.setdefault(
                    f"spark.hadoop.fs.azure.account.key.{url.hostname}", key
                )
        return config


def web_provider(environment: Mapping[str, str] = os.environ) -> WebProvider | None:
    """Build the provider from GEOENRICH_GEOCODER_{URL,KEY,RATE,CONNECTIONS}, if configured."""
    names = ("URL", "KEY", "RATE", "CONNECTIONS")
    url, key, rate, connections = (
        environment.get(f"{ENV_PREFIX}GEOCODER_{name}") for name in names
    )
    if not url and not key:
        return None
    if not url or not key:
        raise ValueError(
            f"set both {ENV_PREFIX}GEOCODER_URL and {ENV_PREFIX}GEOCODER_KEY, or neither"
        )
    return WebProvider(
        url,
        key,
        requests_per_second=float(rate or WebProvider.requests_per_second),
        connections=int(connections or WebProvider.connections),
    )
