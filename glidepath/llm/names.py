"""Detect person names and generate surrogates with the same script, role and gender, using built-in expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# The roles a word can have in a name. If a word occurs in several roles, the first in this order takes precedence.
FEMALE, MALE, GIVEN, FEMALE_FAMILY, FAMILY = range(5)


@dataclass(frozen=True)
class Script:
    """A writing system's known names by role, plus the syllables and endings used to generate synthetic names.

    A script with `honorifics` has no capitalisation or spaces. Its full names (family name first) are treated as
    single words, and the role is inferred from the honorific that follows.
    """

    name: str
    listed: Mapping[int, str]
    syllables: str
    endings: Mapping[int, str]
    female_family: str = "(?!)"
    honorifics: Mapping[int, str] = field(default_factory=dict)
    never_in_names: str = "(?!)"


# Common names, excluding those that are also ordinary words. Pass longer lists to improve recall.
SCRIPTS = (
    Script(
        "Cyrillic",
        {
            FEMALE: "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Екатерина Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
            FEMALE_FAMILY: "Волкова Козлова Лебедева Морозова Новикова Соколова",
            FAMILY: "Волков Козлов Лебедев Морозов Новиков Соколов",
        },
        "бо ва ге да ки ла ми но ра се та фе",
        {
            FEMALE: "лина",
            MALE: "слав",
            GIVEN: "ша",
            FEMALE_FAMILY: "нова",
            FAMILY: "нов",
        },
        female_family="(?:[вн]а|ая)$",
    ),
    Script(
        "Greek",
        {
            FEMALE: "Ελένη Κατερίνα Μαρία Σοφία Δήμητρα",
            MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
        },
        "βα γε δη κα λε μα νι πα ρο τα",
        {
            FEMALE: "νία",
            MALE: "νος",
            GIVEN: "λη",
            FEMALE_FAMILY: "πούλου",
            FAMILY: "πουλος",
        },
        female_family="[^ς]$",
    ),
    Script(
        "Han",
        {
            FEMALE: "王秀英 李桂兰 张丽娟 刘玉梅 陈淑芬 杨晓燕",
            MALE: "王志强 李建军 张俊杰 刘德明 陈永刚 杨文涛",
            FAMILY: "王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 朱 胡 郭 林 罗 郑 梁 宋 唐 韩 冯 邓",
        },
        "林 江 方 高 文 金 白 石 安 云 华 宁 夏 叶 秦 苏",
        {FEMALE: "婷", MALE: "刚", GIVEN: "宁", FEMALE_FAMILY: "林", FAMILY: "林"},
        honorifics={
            FEMALE: "女士|小姐|太太|夫人",
            MALE: "先生",
            GIVEN: "博士|教授|医生|老师",
        },
        never_in_names="[的了是在和与位个些那这]",
    ),
    Script(
        "Latin",
        {
            FEMALE: """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma
                Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
                Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""",
            MALE: """Ahmed Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego François
                George Jacques James Javier Jean John Joseph José Juan Jürgen Klaus Luis Lukas Matthew Michael Miguel
                Mohammed Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang""",
            FAMILY: """Alvarez Bauer Bennett Carter Dubois Fischer Fournier Girard Hartmann Hughes Keller Lambert
                Medina Moreau Morgan Navarro Ortega Palmer Richter Romero Sullivan Vargas Wagner Whitaker""",
        },
        "ba be da do fe ga ka la li ma mi na no ra ro sa ta te va vi",
        {
            FEMALE: "lina",
            MALE: "mund",
            GIVEN: "ley",
            FEMALE_FAMILY: "ton",
            FAMILY: "ton",
        },
    ),
)

_TITLES = {
    FEMALE: "Mrs|Ms|Miss|Madame|Mme|Mlle|Frau|Señora|Sra|Srta|Doña|Госпожа",
    MALE: "Mr|Sir|Monsieur|Herr|Herrn|Señor|Sr|Господин",
    GIVEN: "Dr|Prof|Mx",
}
_TITLE_PATTERN = rf"(?:(?:{'|'.join(_TITLES.values())})\.? ){{1,3}}"
_NAME_WORD_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"


def _get_listed_names(scripts: Sequence[Script], role: int) -> list[str]:
    return [name for script in scripts for name in script.listed.get(role, "").split()]


def _is_in_script(script: Script, word: Column) -> Column:
    return word.rlike(rf"^\p{{Is{script.name}}}")


def _extract_unspaced_names(text: Column, script: Script) -> Column:
    """Extract known full names, and known family names plus one or two characters when followed by an honorific."""
    family_pattern = "|".join(_get_listed_names([script], FAMILY))
    full_names = {role: _get_listed_names([script], role) for role in (FEMALE, MALE)}
    honorific_pattern = f"(?:{'|'.join(script.honorifics.values())})"
    titled_pattern = rf"(?:{family_pattern})(?:(?!{script.never_in_names})\p{{Is{script.name}}}){{1,2}}?{honorific_pattern}"
    name_pattern = rf"(?=\P{{ASCII}})(?:{'|'.join([titled_pattern, *full_names[FEMALE], *full_names[MALE]])})"

    def with_role(name: Column) -> Column:
        role = F.when(name.isin(full_names[FEMALE]), FEMALE).when(
            name.isin(full_names[MALE]), MALE
        )
        for implied_role, honorifics in script.honorifics.items():
            role = role.when(name.rlike(f"(?:{honorifics})$"), implied_role)
        return F.struct(
            F.regexp_replace(name, f"{honorific_pattern}$", "").alias("word"),
            role.otherwise(GIVEN).alias("role"),
        )

    return F.transform(F.regexp_extract_all(text, F.lit(name_pattern), 0), with_role)


def _extract_capitalised_names(text: Column, scripts: Sequence[Script]) -> Column:
    """Extract the words and roles of names that follow a title or begin with a known given name."""
    female_names = _get_listed_names(scripts, FEMALE)
    male_names = _get_listed_names(scripts, MALE)
    given_pattern = f"(?:{'|'.join(female_names + male_names)})"
    titled_pattern = rf"{_TITLE_PATTERN}(?:(?:{given_pattern}|\p{{Lu}}\.) ){{0,2}}{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?"
    untitled_pattern = rf"{given_pattern}(?:-{_NAME_WORD_PATTERN})?(?: (?:{given_pattern}|\p{{Lu}}\.))? {_NAME_WORD_PATTERN}"
    name_pattern = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{titled_pattern}|{untitled_pattern})(?![\p{{L}}\p{{N}}])"

    def split_name(name: Column) -> Column:
        def with_role(word: Column) -> Column:
            is_last = name.endswith(F.concat(F.lit(" "), word))
            first_part = F.substring_index(word, "-", 1)
            role = F.when(first_part.isin(female_names), FEMALE).when(
                first_part.isin(male_names), MALE
            )
            for script in scripts:
                role = role.when(
                    is_last
                    & _is_in_script(script, word)
                    & word.rlike(script.female_family),
                    FEMALE_FAMILY,
                )
            role = role.when(is_last, FAMILY)
            for gender in (FEMALE, MALE):
                role = role.when(name.rlike(rf"^(?:{_TITLES[gender]})\.? "), gender)
            return F.struct(word.alias("word"), role.otherwise(GIVEN).alias("role"))

        without_title = F.regexp_replace(name, f"^{_TITLE_PATTERN}", "")
        return F.transform(
            F.regexp_extract_all(without_title, F.lit(_NAME_WORD_PATTERN), 0), with_role
        )

    return F.flatten(
        F.transform(F.regexp_extract_all(text, F.lit(name_pattern), 0), split_name)
    )


def extract_name_words(text: Column, scripts: Sequence[Script]) -> Column:
    """Return the distinct (`word`, `role`) pairs for the person names in a text."""
    capitalised = _extract_capitalised_names(
        text, [script for script in scripts if not script.honorifics]
    )
    unspaced = (
        _extract_unspaced_names(text, script) for script in scripts if script.honorifics
    )
    return F.array_distinct(F.concat(capitalised, *unspaced))


def _pick_by_hash(choices: Sequence[str], hash_value: Column) -> Column:
    return F.lit([choice.lower() for choice in choices])[
        F.pmod(hash_value, F.lit(len(choices)))
    ]


def generate_name(
    word: Column, role: Column, seed: Column, attempt: int, scripts: Sequence[Script]
) -> Column:
    """Generate a lower-case surrogate name in the word's script, falling back to the last of `scripts`.

    The first attempt picks a known name where available. Later attempts build increasingly long synthetic names.
    """
    name = None
    for script in reversed(scripts):
        syllables = [
            _pick_by_hash(script.syllables.split(), F.xxhash64(seed, F.lit(position)))
            for position in range(attempt + 1)
        ]
        candidate = F.concat(
            *syllables,
            F.lit(
                [script.endings[ending_role] for ending_role in sorted(script.endings)]
            )[role],
        )
        for listed_role, listed_names in script.listed.items() if attempt == 0 else ():
            candidate = F.when(
                role == listed_role,
                _pick_by_hash(listed_names.split(), F.xxhash64(seed)),
            ).otherwise(candidate)
        name = (
            candidate
            if name is None
            else F.when(_is_in_script(script, word), candidate).otherwise(name)
        )
    return name


def match_case(mention: Column, name: Column) -> Column:
    """Return the name in upper case if the mention is all upper case, otherwise in title case."""
    return F.when(mention == F.upper(mention), F.upper(name)).otherwise(F.initcap(name))
