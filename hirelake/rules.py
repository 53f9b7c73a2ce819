"""Rule tables and policies: scoring rules, skills, stages and search settings.

All values here are frozen defaults that callers may replace.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Placeholder phrases found anywhere in a title or description (any case).
PLACEHOLDERS_ANYWHERE = ("your job description here", "lorem ipsum", "career at",
                         "sorry, no results", "classic get a job")
# Placeholder phrases that count only at the very end of the text (any case).
PLACEHOLDERS_AT_END = ("job title", "how apply")

# Title phrases that mark a Data/AI role (any case, no word boundaries).
DATA_AI_TITLE_PHRASES = ("data engineer", "analytics engineer", "data platform", "data scientist",
                         "machine learning", "ml engineer", "ai engineer", "artificial intelligence",
                         "business intelligence", "bi engineer", "etl engineer", "database engineer",
                         "data architect", "data analyst", "analytics developer")

# Keyword bonuses on the search text: (points, whole-word alternatives).
RELEVANCE_KEYWORDS = ((10, ("python",)),
                      (10, ("sql",)),
                      (15, ("spark", "databricks")),
                      (10, ("data pipeline", "etl", "elt", "lakehouse")))
TITLE_BONUS = 55

# Canonical skills in output order, each with its whole-word regex alternatives.
SKILLS = (("python", ("python",)),
          ("sql", ("sql",)),
          ("spark", ("spark", r"apache[ \t\n\r\f\x0B]+spark", "pyspark")),
          ("databricks", ("databricks",)),
          ("airflow", ("airflow",)),
          ("dbt", ("dbt",)),
          ("kafka", ("kafka",)),
          ("aws", ("aws", "amazon web services")),
          ("azure", ("azure", "microsoft azure")),
          ("gcp", ("gcp", "google cloud")),
          ("snowflake", ("snowflake",)),
          ("postgres", ("postgres", "postgresql")),
          ("docker", ("docker",)),
          ("kubernetes", ("kubernetes", "k8s")),
          ("terraform", ("terraform",)),
          ("mlflow", ("mlflow",)),
          ("delta lake", ("delta lake",)))


@dataclass(frozen=True)
class QualityRules:
    """Penalties of the data-quality score."""
    short_description_chars: int = 180
    short_description: int = 40
    placeholder_title: int = 35
    placeholder_description: int = 25
    short_title_chars: int = 4
    short_title: int = 20
    short_company_chars: int = 2
    short_company: int = 20
    missing_source_url: int = 10
    high_quality_min: int = 65
    data_ai_min: int = 55


STAGES = ("saved", "applied", "interviewing", "rejected", "offer", "withdrawn")
BOARD_STAGES = ("saved", "applied", "interviewing", "offer")
ACTIVE_STAGES = ("saved", "applied", "interviewing")


@dataclass(frozen=True)
class SearchPolicy:
    """How a front door turns a request into a ranked list.

    ``web``: k defaults to 8 and is clamped to 1..20, pool = max(1, min(4k, 80)), a
    profile without skills uses weights 0.85/0/0.15, skills are white-space collapsed,
    ties go to quality.  ``tool``: k defaults to 5, pool = max(10, min(5k, 60)) from the
    unclamped k, final k clamped to 1..10, fixed weights, lower-cased skills only.
    """
    channel: str = "web"
    default_k: int = 8
    k_min: int = 1
    k_max: int = 20
    pool_per_k: int = 4
    pool_min: int = 1
    pool_max: int = 80
    pool_from_clamped_k: bool = True
    weights: tuple = (0.65, 0.25, 0.10)
    weights_without_skills: tuple | None = (0.85, 0.0, 0.15)
    collapse_skill_spaces: bool = True
    quality_tiebreak: bool = True


WEB_POLICY = SearchPolicy()
TOOL_POLICY = SearchPolicy(channel="tool", default_k=5, k_min=1, k_max=10, pool_per_k=5, pool_min=10,
                           pool_max=60, pool_from_clamped_k=False, weights_without_skills=None,
                           collapse_skill_spaces=False, quality_tiebreak=False)


@dataclass(frozen=True)
class ChunkSettings:
    size: int = 1200
    overlap: int = 150

    def __post_init__(self):
        if self.size <= 0 or not (0 <= self.overlap < self.size):
            raise ValueError("chunking needs size > 0 and 0 <= overlap < size")


DEFAULT_MODEL = "text-encoder-384-a"
VECTOR_DIM = 384


@dataclass(frozen=True)
class DemoProfile:
    """The demo candidate created when no profile carries its display name."""
    display_name: str = "Demo Candidate"
    headline: str = "Analyst moving from retail reporting to data platforms"
    target_roles: tuple = ("Data Analyst", "Platform Engineer")
    preferred_locations: tuple = ("Remote", "Lisbon")
    remote_only: bool = True
    min_salary: int = 38000
    skills: tuple = ("SQL", "Python", "Spark", "Power BI", "Git")
    resume_text: str = "Six years of sales reporting in SQL; now builds scheduled Spark jobs and their dashboards."


@dataclass(frozen=True)
class Settings:
    quality: QualityRules = field(default_factory=QualityRules)
    chunks: ChunkSettings = field(default_factory=ChunkSettings)
