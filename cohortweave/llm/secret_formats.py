"""Text formats of secrets and similar-looking non-secrets. All values are random, and none is a real credential.

Each format is a method that generates a (prefix, value, suffix) tuple, so whole formats can be held out from training.
"""

from __future__ import annotations

import base64
import random
import string
import uuid
from collections.abc import Sequence

# Publicly documented access token prefixes, key names for secret and non-secret values, placeholders for secrets, and
# words common in source code identifiers.
TOKEN_PREFIXES = (
    "AIza",
    "SG.",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "pypi-",
    "rk_live_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "ya29.",
)
SECRET_NAMES = (
    "access_key",
    "api-key",
    "api_key",
    "auth",
    "auth_token",
    "client_secret",
    "credentials",
    "db_pass",
    "key",
    "passphrase",
    "password",
    "private_key",
    "pwd",
    "secret",
    "secret_access_key",
    "signing_key",
    "token",
)
HARMLESS_NAMES = (
    "build",
    "checksum",
    "commit",
    "etag",
    "file",
    "id",
    "order",
    "request_id",
    "sha256",
    "version",
)
SETTING_NAMES = (
    "auth_mode",
    "author",
    "bypass",
    "key",
    "keyboard",
    "keywords",
    "passage",
    "sort_key",
    "tokenizer",
)
PLACEHOLDERS = (
    "${API_KEY}",
    "********",
    "<your-key-here>",
    "YOUR_API_KEY_HERE",
    "[REDACTED]",
    "os.environ[",
    "required",
    "undefined",
    "xxxxxxxxxxxxxxxx",
    "{{password}}",
)
CODE_WORDS = """abstract adapter array async base64 buffer builder byte cache client config context convert create
    decode default encode event factory float32 from get handler header http2 impl index int64 io ipv6 is json list
    load manager map md5 oauth2 of parse proxy query reader request response s3 service set sha256 sql stream string to
    url utf8 v2 value view with wrapper writer x509 xml""".split()

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

Example = tuple[str, str, str]


class SyntheticExampleGenerator:
    """Generates random examples, using the ``words`` of a corpus as its vocabulary."""

    def __init__(self, rng: random.Random, words: Sequence[str]) -> None:
        self.draw = rng
        self.pick = rng.choice
        self.words = words

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.draw.choices(alphabet, k=self.draw.randint(min_length, max_length))
        )

    def _word(self) -> str:
        return self.pick(self.words)

    def _words(self) -> list[str]:
        return self.draw.choices(self.words, k=self.draw.randint(2, 5))

    def _number(self) -> str:
        return self._drawn(string.digits, 1, 4)

    def _digits(self) -> str:
        groups = (
            self._drawn(string.digits, 2, 6) for _ in range(self.draw.randint(4, 5))
        )
        return self.pick(["", "-", "."]).join(groups)

    def _time(self) -> str:
        return "20{:02}-{:02}-{:02}T{:02}-{:02}".format(
            *(self.draw.randint(1, upper) for upper in (30, 12, 28, 23, 59))
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.draw.getrandbits(128), version=4))

    def _base64(self, n_bytes: int) -> str:
        return base64.b64encode(self.draw.randbytes(n_bytes)).decode()

    def _opaque(self) -> str:
        return self._drawn(_ALPHANUMERIC + self.pick(["", "", "+/", "-_"]), 20, 64)

    def _signed(self) -> str:
        return ".".join(
            prefix + self._drawn(_ALPHANUMERIC + "-_", 16, 44)
            for prefix in ("eyJ", "eyJ", "")
        )

    def _token(self) -> str:
        key_id = self.pick(["AKIA", "ASIA"]) + self._drawn(
            string.ascii_uppercase + string.digits, 16, 16
        )
        prefixed = self.pick(TOKEN_PREFIXES) + self._opaque()
        padded = self._opaque() + self.pick(["", "", "=", "=="])
        return self.pick([prefixed] * 4 + [padded] * 2 + [self._signed(), key_id])

    def _password(self) -> str:
        word_based = (
            self._word().title()
            + self._drawn(string.digits, 2, 4)
            + self._drawn("!#$%&*", 0, 1)
        )
        return self.pick([self._drawn(_ALPHANUMERIC + "!#$%&*", 8, 20), word_based])

    def _identifier(self) -> str:
        words = self._words()
        number = self._number()
        case_fn = self.pick([str.lower, str.upper, str.capitalize])
        version = ".".join(
            [number, self._drawn(string.digits, 1, 2), self._drawn(string.digits, 1, 2)]
        )
        return self.pick(
            [
                self.pick([words[0], ""])
                + "".join(map(str.title, words[1:]))
                + self.pick(["", number]),
                case_fn(self.pick("_-./").join([*words, number])),
                case_fn(words[0] + number + self.pick(["", words[1]])),
                f"{words[0]}-{version}{self.pick(['.tar.gz', '-rc1'])}",
                f"{words[0]}_{self._time()}{self.pick(['.pdf', '.jpg', '.log'])}",
            ]
        )

    def _assigned(self, names: Sequence[str], value: str) -> Example:
        name = self.pick([str.lower, str.lower, str.upper, str.title])(self.pick(names))
        quote = self.pick(['"', "'", "", ""])
        return (
            name + self.pick(["=", " = ", ": ", '": ', " => ", " is "]) + quote,
            value,
            quote,
        )

    def bare_token(self) -> Example:
        return "", self._token(), ""

    def assigned_token(self) -> Example:
        value = self.pick(
            [
                self._token(),
                self._drawn(_HEX, 16, 64),
                self._drawn(_HEX.upper(), 24, 40),
            ]
        )
        return self._assigned(SECRET_NAMES, value)

    def assigned_password(self) -> Example:
        return self._assigned(SECRET_NAMES, self._password())

    def authorization(self) -> Example:
        scheme = self.pick(
            ["Bearer ", "Authorization: Bearer ", "Authorization: Basic "]
        )
        return scheme, self.pick([self._opaque(), self._signed()]), ""

    def url_password(self) -> Example:
        scheme = self.pick(["https", "postgres", "mysql", "redis"])
        return (
            f"{scheme}://{self._word()}:",
            self._password(),
            f"@{self._word()}.example/",
        )

    def private_key(self) -> Example:
        return "PRIVATE KEY-----\n", self._base64(48), "\n"

    def command_option(self) -> Example:
        name = self.pick([*SECRET_NAMES, *["password"] * 4]).replace("_", "-")
        return (
            f"{self._word()} --{name} ",
            self.pick([self._password(), self._password(), self._token()]),
            "",
        )

    def user_option(self) -> Example:
        return (
            f"curl {self.pick(['-u', '--user'])} {self.pick(['admin', self._word()])}:",
            self._password(),
            "",
        )

    def markup_element(self) -> Example:
        name = self.pick([*SECRET_NAMES, *["password"] * 4])
        return (
            f"<{name}>",
            self.pick([self._password(), self._password(), self._token()]),
            f"</{name}>",
        )

    def identifier(self) -> Example:
        return "", self._identifier(), ""

    def code_name(self) -> Example:
        first, *rest = self.draw.choices(
            [*CODE_WORDS, *self._words() * 4], k=self.draw.randint(3, 6)
        )
        name = self.pick([first, first.capitalize()]) + "".join(
            map(str.capitalize, rest)
        )
        return (
            self.pick(["", "", "`", "new ", "self."]),
            name,
            self.pick(["", "", "()"]),
        )

    def serial_number(self) -> Example:
        account = self._drawn(string.ascii_uppercase, 2, 2) + self._digits()
        return (
            "",
            self.pick(
                [
                    *[self._digits()] * 2,
                    self._time(),
                    self._uuid(),
                    self._uuid().upper(),
                    account,
                ]
            ),
            "",
        )

    def mail_address(self) -> Example:
        user = f"{self._word()}.{self.pick(['', self._word()])}{self._number()}"
        return (
            "",
            f"{user}@{self.pick(['mail', self._word()])}{self._number()}.example.com",
            "",
        )

    def page_link(self) -> Example:
        path = f"{self.pick('/-').join(self._words())}/{self._number()}{self.pick(['', '.html'])}"
        return (
            "",
            f"https://{self.pick(['www.', 'docs.', ''])}{self._word()}.example.org/{path}",
            "",
        )

    def document_link(self) -> Example:
        path_prefix = self.pick(
            [
                "document/d/",
                "file/d/",
                "d/",
                "s/",
                "watch?v=",
                "view?id=",
                f"{self._word()}/",
            ]
        )
        resource = self._drawn(
            _ALPHANUMERIC + self.pick(["", "-_"]), 11, 44
        ) + self.pick(["", "/edit", "/view"])
        return (
            "",
            f"https://{self.pick(['docs', 'drive', 'www', self._word()])}.example.com/{path_prefix}{resource}",
            "",
        )

    def integrity_hash(self) -> Example:
        bits = self.pick([256, 384, 384, 512])
        prefix = self.pick(['integrity="', '.js" integrity="', '"integrity": "', ""])
        return prefix, f"sha{bits}-{self._base64(bits // 8)}", '"' if prefix else ""

    def inline_data(self) -> Example:
        mime_type = self.pick(
            [
                "image/png",
                "image/png",
                "image/jpeg",
                "image/gif",
                "font/woff2",
                "application/pdf",
            ]
        )
        content = self.pick(["", "iVBORw0KGgo", "/9j/4AAQ", "R0lGODlh"]) + self._base64(
            self.draw.randint(30, 90)
        )
        return (
            f"{self.pick(['', 'url(', '<img src='])}data:{mime_type};base64,",
            content,
            self.pick(["", '">', ")"]),
        )

    def assigned_id(self) -> Example:
        value = self.pick(
            [
                self._identifier(),
                self._uuid(),
                self._digits(),
                self._drawn(_HEX, 16, 64),
            ]
        )
        return self._assigned(HARMLESS_NAMES, value)

    def setting(self) -> Example:
        return self._assigned(
            SETTING_NAMES,
            self.pick([self._word(), self._word().title(), "_".join(self._words())]),
        )

    def placeholder(self) -> Example:
        prefix, _, suffix = self.pick(
            [self.assigned_password] * 3 + [self.command_option, self.markup_element]
        )()
        return (
            prefix,
            self.pick([self.pick(PLACEHOLDERS), self.pick(PLACEHOLDERS), self._word()]),
            suffix,
        )

    def plain_word(self) -> Example:
        return (
            self.pick(["basic ", "Basic ", "bearer "]),
            self.pick([self._word(), self._word().title()]),
            "",
        )


SECRET_FORMATS = (
    "bare_token",
    "assigned_token",
    "assigned_password",
    "authorization",
    "url_password",
    "private_key",
    "command_option",
    "user_option",
    "markup_element",
)
NON_SECRET_FORMATS = (
    "identifier",
    "code_name",
    "serial_number",
    "mail_address",
    "page_link",
    "document_link",
    "integrity_hash",
    "inline_data",
    "assigned_id",
    "setting",
    "placeholder",
    "plain_word",
)
FORMATS = SECRET_FORMATS + NON_SECRET_FORMATS
